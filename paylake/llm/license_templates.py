"""Text templates for common public licences and their standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. ``family`` classifies the licence by its reuse terms."""

    license: str
    family: str
    text: str


# Short licences and standard file headers, as officially published.
_MIT = """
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
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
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
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.

You should have received a copy of the {name} along with this program.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Short name, full name and versions of the GNU licences.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
# Code, full name and family of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in public_domain, permissive, copyleft and restricted licence templates."""
    bsd_2_clause, bsd_3_clause = (
        _BSD.format(third_clause=text) for text in ("", _NO_ENDORSEMENT)
    )
    templates = [
        LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
        *_build_license_templates("MIT", "permissive", ["MIT License"], _MIT),
        *_build_license_templates("ISC", "permissive", ["ISC License"], _ISC),
        *_build_license_templates(
            "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], bsd_2_clause
        ),
        *_build_license_templates(
            "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], bsd_3_clause
        ),
        *_build_license_templates(
            "Apache-2.0",
            "permissive",
            ["Apache License 2.0", "Apache 2.0 License"],
            _APACHE,
        ),
        *_build_license_templates(
            "MPL-2.0", "copyleft", ["Mozilla Public License 2.0"], _MPL
        ),
        *_build_license_templates(
            "Unlicense", "public_domain", ["Unlicense"], _UNLICENSE
        ),
        *_build_license_templates("CC0-1.0", "public_domain", ["CC0 1.0 Universal"]),
    ]
    for short_name, full_name, versions in _GNU_LICENSES:
        for version in versions:
            names = [
                f"{title} {version}"
                for title in (full_name, f"GNU {short_name}", short_name)
            ]
            header = _GNU.format(name=full_name, version=version)
            templates += _build_license_templates(
                f"{short_name}-{version}", "copyleft", names, header
            )
    for code, full_name, family in _CREATIVE_COMMONS:
        names = [
            f"CC {code} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        ]
        templates += _build_license_templates(f"CC-{code}-4.0", family, names)
    return templates


def _build_license_templates(
    spdx_id: str, family: str, names: list[str], *texts: str
) -> list[LicenseTemplate]:
    """Build templates for a licence's full ``texts``, its SPDX tag and a one-line notice per name."""
    notices = [f"Licensed under the {name}" for name in names]
    variants = [*texts, f"SPDX-License-Identifier: {spdx_id}", *notices]
    return [LicenseTemplate(spdx_id, family, text.strip()) for text in variants]
