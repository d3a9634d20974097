"""Default licence text and notice templates for licence scanning, labelled by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names used in one-line notices, followed by the sentence templates they are substituted into.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": (
        "CC0 1.0",
        "the Creative Commons Zero 1.0 Universal Public Domain Dedication",
    ),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Standard texts of the short licences, and the standard headers prescribed by the long ones.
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
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software."""

# Long licences are matched by prefix, because later sections mention other licences and sometimes quote them at length.
_GNU_HEADER_TEMPLATE = """GNU {} License Version {} Copyright (C) {} Free Software Foundation, Inc. {} Everyone is permitted to
copy and distribute verbatim copies of this license document, but changing it is not allowed. {}"""
_FSF_STREET = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_FSF_SITE = "<https://fsf.org/>"
_OLD_PREAMBLE = "Preamble The licenses for most software are designed to take away your freedom to share and change it."
_MANUAL_PREAMBLE = """0. PREAMBLE The purpose of this License is to make a manual, textbook, or other functional and
useful document "free" in the sense of freedom"""
_GNU_HEADER_FIELDS = {
    "GPL-1.0": (
        "General Public",
        "1, February 1989",
        "1989",
        _FSF_STREET,
        "Preamble The license agreements of most software companies try to keep users at the mercy of those companies.",
    ),
    "GPL-2.0": (
        "General Public",
        "2, June 1991",
        "1989, 1991",
        _FSF_STREET,
        _OLD_PREAMBLE,
    ),
    "GPL-3.0": (
        "General Public",
        "3, 29 June 2007",
        "2007",
        _FSF_SITE,
        "Preamble The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    "LGPL-2.0": (
        "Library General Public",
        "2, June 1991",
        "1991",
        _FSF_STREET,
        "[This is the first released version of the library GPL. It is numbered 2 because it goes with version 2",
    ),
    "LGPL-2.1": (
        "Lesser General Public",
        "2.1, February 1999",
        "1991, 1999",
        _FSF_STREET,
        "[This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library",
    ),
    "LGPL-3.0": (
        "Lesser General Public",
        "3, 29 June 2007",
        "2007",
        _FSF_SITE,
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
    ),
    "AGPL-3.0": (
        "Affero General Public",
        "3, 19 November 2007",
        "2007",
        _FSF_SITE,
        "Preamble The GNU Affero General Public License is a free, copyleft license for software and other kinds",
    ),
    "GFDL-1.2": (
        "Free Documentation",
        "1.2, November 2002",
        "2000, 2001, 2002",
        _FSF_STREET,
        _MANUAL_PREAMBLE,
    ),
    "GFDL-1.3": (
        "Free Documentation",
        "1.3, 3 November 2008",
        "2000, 2001, 2002, 2007, 2008",
        _FSF_SITE,
        _MANUAL_PREAMBLE,
    ),
}
FULL_TEXT_PREFIXES = {
    spdx: _GNU_HEADER_TEMPLATE.format(*parts)
    for spdx, parts in _GNU_HEADER_FIELDS.items()
} | {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use,
        reproduction, and distribution as defined by Sections 1 through 9 of this document. "Licensor" shall mean the
        copyright owner or entity authorized by the copyright owner that is granting the License.""",
    "MPL-1.1": """Mozilla Public License Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or
        otherwise making the Covered Code available to a third party. 1.1. "Contributor" means each entity that creates
        or contributes to the creation of Modifications.""",
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
        entity that creates, contributes to the creation of, or owns Covered Software. 1.2. "Contributor Version" means
        the combination of the Contributions of others (if any) used by a Contributor""",
    "CC0-1.0": """Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES
        NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP.""",
    "PSF-2.0": """PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2 1. This LICENSE AGREEMENT is between the Python Software
        Foundation ("PSF"), and the Individual or Organization ("Licensee") accessing and otherwise using this software
        ("Python") in source or binary form and its associated documentation.""",
    "Artistic-1.0": """The "Artistic License" Preamble The intent of this document is to state the conditions under
        which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control over
        the development of the package""",
}

DEFAULT_TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format(_BSD_THIRD_CLAUSE)),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("GPL-2.0", _GNU.format("General", "2")),
    ("GPL-3.0", _GNU.format("General", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("Affero General", "3")),
    ("Unlicense", _UNLICENSE),
    ("Zlib", _ZLIB),
    *FULL_TEXT_PREFIXES.items(),
    *(
        (spdx, sentence.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for sentence in _NOTICE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
