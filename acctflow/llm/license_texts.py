"""Templates of common licenses: the notices and headers that works carry, and full texts.

Words in braces tell a license from others of nearly the same wording; a match must have them.
"""

from importlib.resources import files

TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "MIT notice": "Released under the {MIT} License.",
    "BSD notice": "Released under the {BSD} License.",
    "ISC notice": "Released under the {ISC} License.",
    "Apache-2.0 notice": ("Licensed under the {Apache} License, Version {2}.0.", "Licensed under {Apache 2}.0."),
    "MPL-2.0 notice": ("Licensed under the {Mozilla} Public License, version {2}.0.", "Licensed under the {MPL 2}.0."),
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0 header": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0 header": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {3} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU General Public License for more details. You should have received a copy of the GNU General Public
License along with this program. If not, see https://www.gnu.org/licenses/.""",
    "MPL-2.0 header": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use
this software for any purpose, including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented;
you must not claim that you wrote the original software. If you use this software in a product, an
acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source
versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",
}

#: The GNU licenses: what they call the work, the license and its version.
for _name, _work, _license, _version in [
    ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"), ("LGPL-2.1", "library", "{Lesser} General", "2.1"),
    ("LGPL-3.0", "library", "{Lesser} General", "3"), ("AGPL-3.0", "program", "{Affero} General", "3"),
]:
    _short = _name.split("-")[0]
    TEMPLATES[f"{_name} notice"] = (
        f"This work is licensed under the GNU {_license} Public License, version {{{_version}}}.", f"Licensed under the GNU {_license} Public License, version {{{_version}}}.",
        f"Licensed under the GNU {_license} Public License {{v{_version}}}.", *(f"under the {{{_short}{between}{_version}}}" for between in ("v", " v", " ", " version ")),
    )
    if f"{_name} header" not in TEMPLATES:
        TEMPLATES[f"{_name} header"] = f"""
This {_work} is free software; you can redistribute it and/or modify it under the terms of the GNU {_license}
Public License as published by the Free Software Foundation; either version {{{_version}}} of the License, or (at
your option) any later version. This {_work} is distributed in the hope that it will be useful, but WITHOUT
ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
the GNU {_license} Public License for more details."""

_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""
_ENDORSEMENT = """
3. {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
TEMPLATES["BSD-2-Clause"] = _CONDITIONS + _DISCLAIMER
TEMPLATES["BSD-3-Clause"] = _CONDITIONS + _ENDORSEMENT + _DISCLAIMER

for _parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
        _long = _parts.replace("BY", "Attribution").replace("SA", "ShareAlike").replace("ND", "NoDerivatives").replace("NC", "NonCommercial")
        _spaced = _long.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivatives").replace("NonCommercial", "Non-Commercial")
        TEMPLATES[f"CC-{_parts}-{_version} notice"] = (
            f"Licensed under {{CC {_parts} {_version}}}.",
            *(f"This work is licensed under a {{Creative Commons {kind} {_version}}} {_scope} License." for kind in sorted({_long, _spaced})),
        )

#: Full texts, one file for each license.
for _file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
    TEMPLATES[_file.name.removesuffix(".txt")] = _file.read_text(encoding="utf-8")

for _name in [
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0",
    "Unlicense", "Zlib",
]:
    TEMPLATES[f"{_name} identifier"] = f"SPDX-License-Identifier: {{{_name}}}"
