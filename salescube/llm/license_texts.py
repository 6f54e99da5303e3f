"""Wordings of common public licences, by SPDX identifier."""

from __future__ import annotations

from importlib import resources

# How notices call each licence.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0"],
    "OFL-1.1": ["the SIL Open Font License, Version 1.1"],
}
SENTENCES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}."]

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
    "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
# Notices that licences ask to be set at the head of a file.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General Public License", "3"),
    "Apache-2.0":
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public License", "3"),
    "MPL-2.0":
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}


def statements() -> list[tuple[str, str]]:
    """Sentences that name a licence, with its identifier."""
    named = [(spdx, name) for spdx, names in NAMES.items() for name in dict.fromkeys([*names, f"the {spdx} License"])]
    return [(spdx, sentence.format(name)) for spdx, name in named for sentence in SENTENCES] + [
        ("all-rights-reserved", "All rights reserved.")]


def bodies() -> list[tuple[str, str]]:
    """File headers and full licence texts, with their identifiers."""
    files = sorted((resources.files(__package__) / "wordings").iterdir(), key=lambda file: file.name)
    return [*HEADERS.items(), *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files)]
