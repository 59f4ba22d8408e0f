"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's text or notice. A match must contain every word in `required`."""

    license: str
    text: str
    required: str = ""


# A short notice is one of these prefixes followed by one of the license names below.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)

_GNU_NAMES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
_OTHER_NAMES = (
    LicenseTemplate("MIT", "the MIT License", "MIT"),
    LicenseTemplate("ISC", "the ISC License", "ISC"),
    LicenseTemplate("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    LicenseTemplate("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    LicenseTemplate("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    LicenseTemplate("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    LicenseTemplate("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    LicenseTemplate("EPL-2.0", "the Eclipse Public License, version 2.0", "Eclipse 2"),
    LicenseTemplate("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0"),
    LicenseTemplate("Unlicense", "the Unlicense", "Unlicense"),
    LicenseTemplate("Zlib", "the zlib License", "zlib"),
)

# The published texts of the short licenses, and the standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated
but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any
source distribution."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software and accompanying documentation covered by this license (the "Software") to use,
reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works
of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject
to the following: The copyright notices in the Software and this entire statement, including the
above license grant, this restriction and the following disclaimer, must be included in all copies
of the Software, in whole or in part, and all derivative works of the Software, unless such copies
or derivative works are solely in the form of machine-executable object code generated by a source
language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING
THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more
information, please refer to <https://unlicense.org/>"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_APACHE_TITLE = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS
AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License"""

_GNU_TITLE = """GNU {name} Version {version}, Copyright (C) Free Software Foundation, Inc. Everyone
is permitted to copy and distribute verbatim copies of this license document, but changing it is not
allowed."""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)


def get_standard_templates() -> list[LicenseTemplate]:
    """Return texts, headers, short notices and SPDX tags of common software and content licenses."""
    names = list(_generate_name_templates())
    identifiers = dict.fromkeys(name.license for name in names)
    return [
        *_generate_text_templates(),
        *(
            name._replace(text=f"{prefix} {name.text}")
            for name in names
            for prefix in _NOTICE_PREFIXES
        ),
        *(name._replace(text=f"under the terms of {name.text}") for name in names),
        *(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
            for spdx_id in identifiers
        ),
    ]


def _generate_text_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", _MIT)
    yield LicenseTemplate("ISC", _ISC)
    yield LicenseTemplate("BSD-2-Clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}")
    bsd_3_clause_text = f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
    yield LicenseTemplate("BSD-3-Clause", bsd_3_clause_text, "endorse")
    yield LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache")
    yield LicenseTemplate("Apache-2.0", _APACHE_TITLE, "Apache 2")
    yield LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla 2")
    yield LicenseTemplate("Zlib", _ZLIB)
    yield LicenseTemplate("BSL-1.0", _BOOST)
    yield LicenseTemplate("Unlicense", _UNLICENSE)
    yield LicenseTemplate("Unlicense", _UNLICENSE_NOTICE, "unencumbered")
    yield LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved")
    for spdx_id, name, version in _iter_gnu_licenses():
        for text in (_GNU_HEADER, _GNU_TITLE):
            yield LicenseTemplate(
                spdx_id, text.format(name=name, version=version), f"{name} {version}"
            )


def _generate_name_templates() -> Iterator[LicenseTemplate]:
    yield from _OTHER_NAMES
    for spdx_id, name, version in _iter_gnu_licenses():
        yield LicenseTemplate(
            spdx_id, f"the GNU {name}, version {version}", f"{name} {version}"
        )
    for family, (name, _) in _GNU_NAMES.items():
        yield LicenseTemplate(
            f"LicenseRef-{family}-Unversioned", f"the GNU {name}", name
        )
    for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            spdx_id = f"CC-{abbreviation}-{version}"
            yield LicenseTemplate(spdx_id, spdx_id, spdx_id)
            yield LicenseTemplate(
                spdx_id, f"a Creative Commons {terms} {version}", f"{terms} {version}"
            )


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            yield f"{family}-{float(version)}", name, version
