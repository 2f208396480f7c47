"""Built-in license templates: full texts of short licenses and standard notices for the rest."""

from collections.abc import Iterator
from itertools import product

# The published text of each license, or the standard header recommended by its steward.
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

{MIT_WARRANTY}"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

ISC = f"""{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{ISC_WARRANTY}"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_WARRANTY}",
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n{BSD_WARRANTY}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n{BSD_NO_ENDORSEMENT}\n{BSD_WARRANTY}",
    "Zlib": ZLIB,
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MPL_HEADER,
}

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)

# SPDX identifier -> (license category, aliases used in notices).
NAMES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "BSD-2-Clause": (
        "permissive",
        ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    ),
    "Zlib": ("permissive", ["zlib License"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0"]),
    "BSL-1.0": ("permissive", ["Boost Software License, Version 1.0"]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, Version 2.0"]),
    "EPL-2.0": ("copyleft", ["Eclipse Public License, Version 2.0"]),
    "Unlicense": ("public_domain", []),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
}
GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
    "Text is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
)


def iter_license_templates() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license_id, category, text)`` for every built-in license template."""
    yield "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    for license_id, category, aliases, texts in _licenses():
        yield license_id, category, f"SPDX-License-Identifier: {license_id}"
        for text, title in product(
            texts, ["", *aliases, *(f"{alias} ({license_id})" for alias in aliases)]
        ):
            yield license_id, category, f"{title}\n\n{text}"
        for notice_parts in product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            [license_id, f"{license_id} License", *aliases],
        ):
            yield license_id, category, " ".join(notice_parts)


def _licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    for license_id, (category, aliases) in NAMES.items():
        yield license_id, category, aliases, (
            [FULL_TEXTS[license_id]] if license_id in FULL_TEXTS else []
        )
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            short_ver = version.removesuffix(".0")
            aliases = [
                f"{title} v{ver}"
                for title in (name, family, f"GNU {family}")
                for ver in (version, short_ver)
            ]
            headers = [
                GNU_HEADER.format(work=work, name=name, version=short_ver)
                for work in ("program", "library")
            ]
            yield f"{family}-{version}-only", "copyleft", aliases, []
            yield f"{family}-{version}-or-later", "copyleft", [
                f"{alias} or later" for alias in aliases
            ], headers
    for (family, category), (version, jurisdiction) in product(
        CC_FAMILIES.items(), CC_VERSIONS.items()
    ):
        name = f"Creative Commons {'-'.join(CC_ELEMENTS[element] for element in family.split('-'))} {version}"
        aliases = [
            name,
            f"{name} License",
            f"{name} {jurisdiction}",
            f"{name} {jurisdiction} License",
        ]
        yield f"CC-{family}-{version}", category, aliases, []
