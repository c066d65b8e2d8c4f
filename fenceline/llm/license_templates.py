"""Built-in license templates: public license texts, standard file headers and one-line notices."""

from collections.abc import Iterator

# Full texts of short licenses, as officially published.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_2_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{_BSD_CONDITIONS}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"

# Standard file headers for long licenses. Each full license text includes its header, so it matches too.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# License families by SPDX prefix, with their titles and versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Prefixes for one-line notices, and the titles they use for the remaining licenses.
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")
_TITLES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (SPDX identifier, template text) pairs."""
    return [
        ("Apache-2.0", APACHE_HEADER),
        ("BSD-2-Clause", BSD_2_CLAUSE),
        ("BSD-3-Clause", BSD_3_CLAUSE),
        ("ISC", ISC),
        ("MIT", MIT),
        ("MIT", _MIT_GRANT),
        ("MPL-2.0", MPL_HEADER),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        *(
            (name, GNU_HEADER.format(title=title, version=version))
            for name, title, version in _iter_gnu_licenses()
        ),
        *(
            (name, f"{prefix} {title}.")
            for name, title in _iter_license_titles()
            for prefix in _NOTICE_PREFIXES
        ),
        *(
            (name, f"SPDX-License-Identifier: {name}")
            for name in dict(_iter_license_titles())
        ),
    ]


def _iter_gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{family}-{version}", title, version.removesuffix(".0")


def _iter_license_titles() -> Iterator[tuple[str, str]]:
    yield from _TITLES.items()
    for name, title, version in _iter_gnu_licenses():
        yield name, f"the {title}, version {version}"
    for terms in _CC_LICENSES:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version, scope in _CC_VERSIONS.items():
            yield f"CC-{terms}-{version}", f"CC {terms} {version}"
            yield f"CC-{terms}-{version}", f"a Creative Commons {expanded_terms} {version} {scope} License"
