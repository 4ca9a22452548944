"""Licence texts, file headers and one-line notices for the built-in catalogue."""

from importlib.resources import files
from itertools import product

# Published texts of short licences and standard file headers, without the title and copyright line.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_THIRD_CLAUSE_AUTHOR_VARIANT = """3. The name of the author may not be used to endorse or promote products derived
from this software without specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

SHORT_LICENCE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "GPL-2.0-or-later": _GNU_HEADER.format(name="General Public License", version=2),
    "GPL-3.0-or-later": _GNU_HEADER.format(name="General Public License", version=3),
    "LGPL-3.0-or-later": _GNU_HEADER.format(
        name="Lesser General Public License", version=3
    ),
    "AGPL-3.0-or-later": _GNU_HEADER.format(
        name="Affero General Public License", version=3
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# In long licences, this line is followed by an appendix on how to apply the licence, which copies often omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The terms of the Creative Commons licences, and their six combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Components of the prefixes of one-line notices.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")
NOTICE_PREFIXES = [" ".join(words) for words in product(_SUBJECTS, _VERBS, _ARTICLES)]


def _get_licence_aliases() -> dict[str, list[str]]:
    """Map each SPDX identifier to the aliases used in notices and titles."""
    aliases = {
        "MIT": ["MIT License", "MIT License (MIT)"],
        "ISC": ["ISC License"],
        "0BSD": ["BSD Zero Clause License"],
        "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
        "Zlib": ["zlib License"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
        ],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
        ],
        "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    }
    for code, qualifier, versions in (
        ("GPL", "", (2.0, 3.0)),
        ("LGPL", "Lesser", (2.1, 3.0)),
        ("AGPL", "Affero", (3.0,)),
    ):
        for version in versions:
            titles = (f"GNU {qualifier} General Public License", f"GNU {code}", code)
            version_labels = (f"version {version:g}", f"v{version:g}", f"v{version}")
            aliases[f"{code}-{version}-only"] = [
                " ".join(parts) for parts in product(titles, version_labels)
            ]
    for code, (version, edition) in product(
        _CC_CODES, {"3.0": "Unported", "4.0": "International"}.items()
    ):
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        aliases[f"CC-{code}-{version}"] = [
            f"Creative Commons {terms} {version} {edition} License"
        ]
    return aliases


def load_full_texts() -> dict[str, str]:
    """Load the long licence texts, keyed by SPDX identifier, from the unmodified public copies in ``licence_files``."""
    entries = sorted(
        (files(__package__) / "licence_files").iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".txt"): entry.read_text("utf-8") for entry in entries
    }


def get_licence_variants() -> dict[str, list[str]]:
    """Map each SPDX identifier to its SPDX tag line and its texts with and without a title or appendix."""
    aliases = _get_licence_aliases()
    full_texts = load_full_texts()
    variants = {
        licence: [f"SPDX-License-Identifier: {licence}"]
        for licence in SHORT_LICENCE_TEXTS | aliases | full_texts
    }
    for licence, text in full_texts.items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        variants[licence] += dict.fromkeys([text, terms, terms + end_marker])
    for licence, text in SHORT_LICENCE_TEXTS.items():
        titles = [
            "",
            *(
                f"{article} {alias}"
                for article in ("", "The")
                for alias in aliases.get(licence, ())
            ),
        ]
        variants[licence] += [f"{title}\n\n{text}" for title in titles]
    variants["BSD-3-Clause"].append(
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE_AUTHOR_VARIANT)
    )
    return variants


def get_notice_suffixes() -> dict[str, list[str]]:
    """Map each SPDX identifier to the names that can follow any of the ``NOTICE_PREFIXES``."""
    aliases = _get_licence_aliases()
    return {
        licence: [licence, *aliases.get(licence, ())]
        for licence in SHORT_LICENCE_TEXTS | aliases
    }
