"""Notices and texts of common licences, also those that differ by one word."""

import random

import numpy as np
import pytest

from courtside.llm import licences

KNOWN = licences.Templates(licences.TEMPLATES, licences.SIMILARITY)
HEADER = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} License as published\n"
          "by the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")


def found(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return {licence for _, _, _, licence, _ in KNOWN.scan(data, np.array([0, len(data)]))}


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the MIT License.", "MIT notice"),
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0 notice"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0 notice"),
    ("Released under the Unlicense.", "Unlicense notice"),
    ("This project is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0 notice"),
    (HEADER.format("Affero General Public", 3), "AGPL-3.0 header"),
    (HEADER.format("Lesser General Public", 3), "LGPL-3.0 header"),
    (HEADER.format("General Public", 2), "GPL-2.0 header"),
    ("You may not impose any further restrictions on the exercise of the\nrights granted or affirmed under this License.  For example, you may\n"
     "not impose a license fee, royalty, or other charge for exercise of\nrights granted under this License, and you may not initiate litigation\n"
     "(including a cross-claim or counterclaim in a lawsuit) alleging that\nany patent claim is infringed by making, using, selling, offering for\n"
     "sale, or importing the Program or any portion of it.", "GPL-3.0 or AGPL-3.0 text"),
])
def test_licence_is_told_apart(text, licence):
    assert found(f"Some words before.\n\n{text}\n\nSome words after.") == {licence}


def test_notice_among_repeated_words():
    assert found("Licensed under the MIT License" + " foo" * 9) == {"MIT notice"}


def test_notice_within_a_line():
    assert found("A small tool for maps. Licensed under the MIT License. Have a look at the pages below for more.") == {"MIT notice"}


def test_scan_equals_unpruned_comparison():
    """Made-up lines of template parts and repeated words against every template, without any bounds."""
    rng = random.Random(9)
    notices = [own if isinstance(own, str) else own[0] for own in licences.TEMPLATES.values()]
    parts = [n for n in notices if len(n) < 200 and "\n" not in n]
    lines = []
    for _ in range(400):
        words = rng.choice(parts).replace(".", "").split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words)):0] = [rng.choice(["foo", "the", "of"])] * rng.choice([1, 1, 6])
        lines.append(" ".join(words))
    text = "\n".join(lines)
    data = np.frombuffer(text.encode(), np.uint8)
    got = {(start, licence) for _, start, _, licence, _ in KNOWN.scan(data, np.array([0, len(data)]))}
    want, at = set(), 0
    for line in lines:
        own = set(licences.bigrams(line).tolist())
        dice = [(2 * len(own & set(t.tolist())) / (len(own) + len(t)), -k) for k, t in enumerate(KNOWN.sets)]
        value, k = max(dice)
        if value >= licences.SIMILARITY:
            want.add((at, KNOWN.names[-k]))
        at += len(line.encode()) + 1
    assert got == want and len(want) > 50
