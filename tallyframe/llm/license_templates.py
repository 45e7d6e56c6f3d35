"""Built-in templates for the license scanner, labelled with their SPDX identifiers."""

from __future__ import annotations

# Standard texts and file headers published by the license stewards.
WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
{WARRANTY_DISCLAIMER}"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

UNLICENSE = "This is free and unencumbered software released into the public domain."

# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["3.0", "4.0"]


def get_standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license identifier, text) pairs."""
    templates = [
        ("MIT", MIT),
        ("ISC", ISC),
        ("BSD-2-Clause", BSD_2_CLAUSE),
        ("BSD-3-Clause", BSD_3_CLAUSE),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MOZILLA_HEADER),
        ("Unlicense", UNLICENSE),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    names_by_id = dict(LICENSE_NAMES)
    for short_name, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            license_id = f"{short_name}-{version}"
            templates.append(
                (license_id, GNU_HEADER.format(name=name, version=version))
            )
            names_by_id[license_id] = [
                f"the {name}, version {version}",
                f"the {license_id}",
            ]
    for short_name, terms in CREATIVE_COMMONS_TERMS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            full_name = f"a Creative Commons {terms} {version}"
            names_by_id[f"CC-{short_name}-{version}"] = [
                f"CC {short_name} {version}",
                full_name,
            ]
    for license_id, aliases in names_by_id.items():
        templates += [(license_id, f"Licensed under {name}.") for name in aliases]
    return templates
