"""Text templates for detecting common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern for a licence. Words in square brackets are required for a match.

    If ``opens_expression`` is set, the text ends in a licence identifier that may be followed by
    SPDX operators and further identifiers.
    """

    license: str
    name: str
    text: str
    opens_expression: bool = False


# Licence names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU [Affero General Public License], version [3]"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License"],
    "CC-BY-4.0": [
        "[CC BY 4.0]",
        "a [Creative Commons Attribution 4.0] International License",
    ],
    "CC-BY-NC-4.0": [
        "[CC BY-NC 4.0]",
        "a [Creative Commons Attribution-NonCommercial 4.0] International License",
    ],
    "CC-BY-NC-ND-4.0": ["[CC BY-NC-ND 4.0]"],
    "CC-BY-NC-SA-4.0": ["[CC BY-NC-SA 4.0]"],
    "CC-BY-ND-4.0": ["[CC BY-ND 4.0]"],
    "CC-BY-SA-4.0": [
        "[CC BY-SA 4.0]",
        "a [Creative Commons Attribution-ShareAlike 4.0] International License",
    ],
    "CC0-1.0": ["[CC0] 1.0 Universal"],
    "GPL-2.0": ["the [GNU General Public License], version [2]"],
    "GPL-3.0": ["the [GNU General Public License], version [3]"],
    "ISC": ["the [ISC] License"],
    "LGPL-3.0": ["the GNU [Lesser General Public License], version [3]"],
    "MIT": ["the [MIT] License"],
    "MPL-2.0": ["the [Mozilla Public License], version [2.0]"],
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Published text of licence grants and standard file headers.
_GRANT_TEXTS = {
    "Apache-2.0": """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed
        to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the
        terms of the [GNU General Public License] as published by the Free Software Foundation,
        either version [3] of the License, or (at your option) any later version.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License], v.
        [2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and [unencumbered] software released into the [public domain].",
}
_GRANT_TEXTS[
    "BSD-3-Clause"
] = f"""{_GRANT_TEXTS["BSD-2-Clause"]} 3. Neither the name of the copyright holder
    nor the names of its contributors may be used to [endorse or promote] products derived from
    this software without specific prior written permission."""
_GRANT_TEXTS["GPL-2.0"] = _GRANT_TEXTS["GPL-3.0"].replace("[3]", "[2]")

COMMON_TEMPLATES = (
    *(
        Template(license_id, "notice", f"{prefix} {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(Template(license_id, "grant", text) for license_id, text in _GRANT_TEXTS.items()),
    *(
        Template(
            license_id,
            "tag",
            f"[SPDX-License-Identifier: {license_id}]",
            opens_expression=True,
        )
        for license_id in _LICENSE_NAMES | _GRANT_TEXTS
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "[All rights reserved]"),
)
