"""Licence notices, headers and texts to look for, by licence.

Notices are made from the usual wordings and every name of a licence, so that
licences whose names differ by one word each have their own.  Of the long texts,
those paragraphs count that only one of them has.
"""

import re
from collections import Counter
from pathlib import Path

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_NOTICE = """\
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""

_APACHE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GNU = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_GNU_ONLY = """\
This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name}
License as published by the Free Software Foundation; version {version} of the License."""

_AGPL = """\
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software."""

_MPL = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_BSL = """\
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
Software is furnished to do so, all subject to the following:"""

_UNLICENSE = """\
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_WORDINGS = ("Licensed under {}.", "Licensed under the {}.", "This work is licensed under {}.", "This work is licensed under the {}.",
             "This work is licensed under a {}.", "This project is licensed under the {}.", "This software is licensed under the {}.",
             "Released under {}.", "Released under the {}.", "Distributed under the {}.", "This software is released under the {}.",
             "This project is licensed under the {} - see the LICENSE file for details.", "SPDX-License-Identifier: {}")

_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License", "CC0 1.0", "CC0-1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL-2.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT licence", "MIT"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"),
    "Unlicense": ("Unlicense",),
}
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _port in (("3.0", "Unported"), ("4.0", "International")):
        _NAMES[f"CC-{_short}-{_version}"] = (f"CC {_short} {_version}", f"Creative Commons {_long} {_version} {_port} License",
                                             f"Creative Commons {_long} {_version} License")
_GNU_NAMES = {"GPL": "General Public", "LGPL": "Lesser General Public", "AGPL": "Affero General Public"}
_GNU_VERSIONS = (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))
for _short, _version in _GNU_VERSIONS:
    _full = f"{_version}.0" if "." not in _version else _version
    _NAMES[f"{_short}-{_full}"] = (f"GNU {_GNU_NAMES[_short]} License, version {_version}", f"GNU {_GNU_NAMES[_short]} License v{_full}", f"GNU {_short} v{_version}",
                                   f"{_short}v{_version}", f"{_short}-{_full}", f"{_short}-{_full}-only", f"{_short}-{_full}-or-later")

# The GNU Affero text has most paragraphs of the GPL's third version.
_BODIES = {"Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0 or AGPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
           "MPL-2.0": "MPL-2.0"}


def _plain(text: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


def _own_paragraphs() -> dict[str, tuple[str, ...]]:
    """Paragraphs of ten words or more that only one of the long texts has."""
    folder = Path(__file__).parent / "licence_bodies"
    texts = {name: {_plain(p): p for p in re.split(r"\n\s*\n", (folder / f"{file}.txt").read_text())} for file, name in _BODIES.items()}
    holders = Counter(plain for own in texts.values() for plain in own)
    return {f"{name} text": tuple(p for plain, p in own.items() if holders[plain] == 1 and len(plain.split()) >= 10) for name, own in texts.items()}


TEMPLATES: dict[str, str | tuple[str, ...]] = {
    **{f"{name} notice": tuple(wording.format(own) for own in names for wording in _WORDINGS) for name, names in _NAMES.items()},
    **{f"{short}-{version if '.' in version else version + '.0'} header": tuple(text.format(name=_GNU_NAMES[short], version=version) for text in (_GNU, _GNU_ONLY))
       for short, version in _GNU_VERSIONS},
    **_own_paragraphs(),
    "AGPL-3.0 text": _AGPL,
    "Apache-2.0 header": _APACHE,
    "BSD text": _BSD,
    "BSL-1.0 text": _BSL,
    "ISC text": _ISC,
    "MIT text": _MIT,
    "MIT conditions": _MIT_NOTICE,
    "MPL-2.0 header": _MPL,
    "Unlicense text": _UNLICENSE,
}
