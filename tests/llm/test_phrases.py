"""Collocations against plain counting, and the summaries' guarantee."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courtside.llm import phrases as P

DOCS = "doc_id long, text string, lang string, a string, n string"


@pytest.mark.parametrize("room", [1, 300, 401])
def test_summary_loses_no_frequent_key(room):
    rng = np.random.default_rng(room)
    keys = (rng.zipf(1.3, 20_000) % 5000).astype(np.uint64)
    summary = P.Summary(50, room)
    for a in range(0, len(keys), 700):
        summary.add(*np.unique(keys[a : a + 700], return_counts=True))
    own, counts = np.unique(keys, return_counts=True)
    assert set(own[counts >= 50]) <= set(summary.survivors())
    if room > len(keys) / 50:  # mass divided by the threshold
        assert len(summary.keys) <= summary.room == room


def texts():
    """Made-up texts with fixed phrases, odd spaces, capitals and stops inside phrases."""
    rng, rows = random.Random(2), []
    common = [f"w{k}" for k in range(12)]
    fixed = ["New York City", "par exemple", "ab cd ef gh ij", "x y"]
    for k in range(400):
        out = []
        for _ in range(rng.randrange(1, 40)):
            out.append(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) if rng.random() < 0.8 else f"r{rng.randrange(4000)}é")
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " . ", " "]) for w in out)
        rows.append((k, text, rng.choice(["en", "fr", None, "und"]), "x", "y"))
    return [*rows, (None, None, "en", None, None), (1, "", "en", None, None), (1, " \n", "de", None, None), rows[0], rows[0]]


def expected(rows, least, best):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    for lang, own in counts.items():
        frequent = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        inside = {}
        for p, c in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if (i, j) != (0, len(p)):
                        inside[p[i:j]] = max(inside.get(p[i:j], 0), c)
        found = []
        for p, a in frequent.items():
            if inside.get(p, 0) < a:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("best", [7, 2000])
def test_collocations(spark, monkeypatch, best):
    monkeypatch.setattr(P, "ROOM", 50)
    monkeypatch.setattr(P, "FLUSH", 1000)
    rows = texts()
    got = P.collocations(spark.createDataFrame(rows, DOCS), least=8, best=best)
    want = set(expected(rows, 8, best))
    assert len(want) > 20
    assert {tuple(r) for r in got.collect()} == want


def test_no_documents(spark):
    assert P.collocations(spark.createDataFrame([], DOCS)).count() == 0
