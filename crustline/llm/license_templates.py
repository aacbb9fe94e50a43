"""Template texts for licence detection, labelled by SPDX identifier."""

# A plain "All rights reserved" notice. It often precedes an actual licence, which takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in one-line notices and licence titles. Licences whose names are also
# common words in source code are matched by SPDX tag instead.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "SSPL-1.0": ["Server Side Public License, version 1"],
    "Unlicense": [],
    "Zlib": [],
}
# Creative Commons licence types, with the scope and condition names used by each version.
CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_CONDITIONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike"}
CC_VERSIONS = {
    "3.0": ("Unported", CC_CONDITIONS | {"ND": "NoDerivs"}),
    "4.0": ("International", CC_CONDITIONS | {"ND": "NoDerivatives"}),
}
NOTICE_FORMATS = (
    "{}",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
)

# Standard headers for long licences, and the full text of short ones.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {kind} Public License for more details."""
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}
APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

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
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""


def build_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(SPDX identifier, template text)`` pairs."""
    templates = [
        (RIGHTS_RESERVED, "All rights reserved."),
        ("Apache-2.0", APACHE_TITLE),
        ("Apache-2.0", APACHE_HEADER),
        ("BSD-2-Clause", BSD_TEXT.format(third_clause="")),
        ("BSD-3-Clause", BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE)),
        ("ISC", ISC_TEXT),
        ("MIT", MIT_TEXT),
        ("MPL-2.0", MOZILLA_HEADER),
        (
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
    ]
    for spdx_id, (kind, version, date) in GNU_LICENSES.items():
        title = f"GNU {kind} Public License Version {version}, {date}"
        texts = (title, GNU_HEADER, f"{GNU_HEADER}\n{GNU_WARRANTY}")
        templates += [
            (spdx_id, text.format(kind=kind, version=version)) for text in texts
        ]
    for spdx_id, names in (LICENSE_NAMES | _build_creative_commons_names()).items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, fmt.format(name)) for name in names for fmt in NOTICE_FORMATS
        ]
    return templates


def _build_creative_commons_names() -> dict[str, list[str]]:
    names = {}
    for version, (scope, condition_names) in CC_VERSIONS.items():
        for kind in CC_KINDS:
            conditions = "-".join(condition_names[code] for code in kind.split("-"))
            title = f"Creative Commons {conditions} {version} {scope} License"
            names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", title]
    return names
