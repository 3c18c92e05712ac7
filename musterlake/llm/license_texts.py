"""Default templates for license scanning, keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in one-line notices, such as "released under ...".
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
}

# The Creative Commons licenses are combinations of these conditions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
CC_VERSIONS = ["2.0", "3.0", "4.0"]

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# The official grant text or standard file header of each license.
LICENSE_PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for each license's passage, one-line notices and SPDX tag."""
    names_by_id = dict(LICENSE_NAMES)
    for variant in CC_VARIANTS:
        full_name = "Creative Commons " + "-".join(
            CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        for version in CC_VERSIONS:
            aliases = [
                f"{article}{name}"
                for name in (f"CC {variant}", full_name)
                for article in ("", "a ", "the ")
            ]
            names_by_id[f"CC-{variant}-{version}"] = [
                f"{alias} {version}" for alias in aliases
            ]
    return [
        *[LicenseTemplate(*passage) for passage in LICENSE_PASSAGES.items()],
        *[
            LicenseTemplate(spdx_id, f"{prefix} {name}")
            for spdx_id in names_by_id
            for name in names_by_id[spdx_id]
            for prefix in ("under", "terms of")
        ],
        *[
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in names_by_id
        ],
    ]
