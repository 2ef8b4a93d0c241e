"""Built-in licence texts and notices, available without an external licence directory."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Standard texts of the short permissive licences, and standard headers of the longer ones.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
# Copies of long licences often omit the "how to apply" appendix that follows the terms.
_END_OF_TERMS = re.compile("END OF TERMS AND CONDITIONS|(?=ADDENDUM: How to use)")

# One-line notices are the Cartesian product of subjects, phrases, articles and licence names.
_PHRASES = ("Licensed under", "Released under", "Distributed under", "Available under")
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_ARTICLES = ("", "the", "a", "the terms of the")
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}
_GNU_VERSIONS = {
    ("GPL", "GNU General Public License"): (2.0, 3.0),
    ("LGPL", "GNU Lesser General Public License"): (2.1, 3.0),
    ("AGPL", "GNU Affero General Public License"): (3.0,),
}
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}


def iter_standard_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs, where a standalone text identifies the licence."""
    full_texts = {
        "MIT": MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for license_id, text in full_texts.items():
        title = _LICENSE_NAMES[license_id][0]
        for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
            yield license_id, f"{heading}\n{text}"
    yield from _iter_packaged_texts()
    yield "Apache-2.0", _APACHE_HEADER
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."

    aliases_by_id = dict(_LICENSE_NAMES)
    for (abbreviation, name), versions in _GNU_VERSIONS.items():
        for version in versions:
            license_id = f"{abbreviation}-{version}"
            short_version = f"{version:g}"
            yield f"{license_id}-or-later", _GPL_HEADER.format(
                name=name, version=short_version
            )
            aliases = (
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{abbreviation}v{short_version}",
            )
            aliases_by_id |= {
                license_id: aliases,
                f"{license_id}-only": (),
                f"{license_id}-or-later": (),
            }
    for kind in _CC_KINDS:
        terms = "-".join(_CC_TERMS[term] for term in kind.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            name = f"Creative Commons {terms} {version}"
            aliases_by_id[f"CC-{kind}-{version}"] = (
                name,
                f"{name} {jurisdiction} License",
            )

    for license_id, aliases in aliases_by_id.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in product(_SUBJECTS, _PHRASES, _ARTICLES, (license_id, *aliases)):
            yield license_id, " ".join(parts)


def _iter_packaged_texts() -> Iterator[tuple[str, str]]:
    """Yield each packaged long licence, both in full and truncated at the end of its terms."""
    for file in sorted((files("ebbline.llm") / "long_licenses").iterdir(), key=str):
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        if end_match := _END_OF_TERMS.search(text):
            for length in set(end_match.span()):
                yield license_id, text[:length]
