"""Templates for common licences: full texts, standard headers and one-line notices."""

import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.expressions import literal_dataframe

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The GNU public licences: SPDX identifier, kind, version and date.
GNU_LICENSES = (
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)

# Each combination of these conditions and versions is a Creative Commons licence.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ("2.0", "3.0", "4.0")

# Maps each SPDX identifier to the aliases used in licence notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "MIT-0": ("the MIT No Attribution License",),
    "JSON": ("the JSON License",),
    "ISC": ("the ISC License",),
    "0BSD": ("the BSD Zero Clause License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSD-4-Clause": ("the BSD 4-Clause License",),
    "Apache-1.1": ("the Apache Software License, Version 1.1",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "EPL-1.0": ("the Eclipse Public License 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.2": ("the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("the Creative Commons Zero 1.0 Universal dedication",),
    **{
        license_id: (
            f"the GNU {kind} Public License, version {version}",
            f"the GNU {kind} Public License v{float(version)}",
            f"the {license_id.partition('-')[0]}v{version}",
        )
        for license_id, kind, version, _ in GNU_LICENSES
    },
    **{
        f"CC-{code}-{version}": (f"a Creative Commons {CC_CONDITIONS[code]} {version}",)
        for code, version in product(CC_CONDITIONS, CC_VERSIONS)
    },
}

# The title line at the start of each licence text.
LICENSE_TITLES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "CC0 1.0 Universal",
    **{
        license_id: f"GNU {kind} Public License Version {version}, {date}"
        for license_id, kind, version, date in GNU_LICENSES
    },
    **{
        f"CC-{code}-4.0": f"{name} 4.0 International"
        for code, name in CC_CONDITIONS.items()
    },
}

# Phrases that precede the licence name in a notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so{conditions}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_CONDITIONS = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""

_JSON_CONDITIONS = (
    f"{_MIT_CONDITIONS}\n\nThe Software shall be used for Good, not Evil."
)

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{conditions}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITIONS = """, provided that the above copyright notice and this permission notice appear in
all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{further_clauses}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the copyright
holder.
"""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {name} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {name} Public License for more details.

You should have received a copy of the GNU {name} Public License along with this program."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law."""

# The full text of each short licence, and the standard file header of each long one.
LICENSE_TEXTS = {
    "MIT": _MIT.format(conditions=_MIT_CONDITIONS),
    "MIT-0": _MIT.format(conditions="."),
    "JSON": _MIT.format(conditions=_JSON_CONDITIONS),
    "ISC": _ISC.format(conditions=_ISC_CONDITIONS),
    "0BSD": _ISC.format(conditions="."),
    "BSD-2-Clause": _BSD.format(further_clauses=""),
    "BSD-3-Clause": _BSD.format(further_clauses=f"3. {_BSD_ENDORSEMENT}"),
    "BSD-4-Clause": _BSD.format(
        further_clauses=f"3. {_BSD_ADVERTISING}4. {_BSD_ENDORSEMENT}"
    ),
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MPL,
    **{
        name: _GNU.format(name=kind, version=version)
        for name, kind, version, _ in GNU_LICENSES
    },
    "Unlicense": _UNLICENSE,
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Required phrases for headers that are otherwise nearly identical to those of related licences.
_HEADER_NAMES = {
    "Apache-2.0": ["Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    **{
        name: [f"GNU {kind} Public License", version]
        for name, kind, version, _ in GNU_LICENSES
    },
}
_NO_LONGER_NAME_LOOKAHEAD = r"(?!(?: \w++){1,3} license)"
_STOP_WORDS = ("a", "the", "version", "v")


def standard_template_texts() -> list[tuple[str, str]]:
    """Return the built-in templates as (licence ID, text) pairs."""
    return [(license_id, text) for license_id, text, _ in _named_template_texts()]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame of ``license``, ``text`` and ``name``."""
    return literal_dataframe(
        spark, _named_template_texts(), "license string, text string, name string"
    )


def build_name_pattern(*phrases: str) -> str:
    """Build a ``name`` regex that matches the phrases in order and close together.

    It rejects a match that is a prefix of a longer licence name. Punctuation, articles and the word
    "version" may vary.
    """

    def build_phrase_pattern(phrase: str) -> str:
        words = re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", phrase.lower())
        separator = rf"\W*+(?:(?:{'|'.join(_STOP_WORDS)})\W*+)?"
        return separator.join(
            re.escape(word) for word in words if word not in _STOP_WORDS
        )

    pattern = r"(?s:.{0,90}?)(?<![\d.])".join(map(build_phrase_pattern, phrases))
    return rf"\b{pattern}(?![-.]?\w| with\b)"


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from a directory with one ``NAME.txt`` file per licence."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def _named_template_texts() -> list[tuple[str, str, str]]:
    templates = [
        (
            license_id,
            text,
            (
                build_name_pattern(*names)
                if (names := _HEADER_NAMES.get(license_id))
                else ""
            ),
        )
        for license_id, text in LICENSE_TEXTS.items()
    ]
    for license_id, title in LICENSE_TITLES.items():
        templates.append(
            (license_id, title, rf"(?m)^[^\w\n]*+(?:the )?{build_name_pattern(title)}")
        )
    for license_id, names in LICENSE_NAMES.items():
        for prefix, name in product(NOTICE_PREFIXES, [license_id, *names]):
            pattern = build_name_pattern(f"{prefix[prefix.index('under') :]} {name}")
            lookahead = _NO_LONGER_NAME_LOOKAHEAD if name == license_id else ""
            templates.append((license_id, f"{prefix} {name}.", pattern + lookahead))
        field = f"License: {license_id}"
        templates.append((license_id, field, build_name_pattern(field)))
        templates.append(
            (license_id, f"SPDX-License-Identifier: {license_id}", "spdx-license")
        )
    return templates
