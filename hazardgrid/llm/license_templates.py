"""Default templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license identifier and a reference text that declares that license."""

    license: str
    text: str


# Common license names, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Terms, combinations and versions used to generate the Creative Commons license names.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Format strings for license notices; the placeholder takes the license name.
_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Distinctive passages from public license texts and standard headers.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_GNU_HEADER = """
    This {} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""
_PASSAGES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "GPL-2.0": _GNU_HEADER.format("program", "General", "2"),
    "GPL-3.0": _GNU_HEADER.format("program", "General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("library", "Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("library", "Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("program", "Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Build templates for all notice and name combinations, SPDX tags and distinctive passages."""
    license_names = dict(_LICENSE_NAMES)
    for terms in _CC_LICENSES:
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version, scope in _CC_VERSIONS.items():
            long_name = f"a Creative Commons {expanded_terms} {version} {scope} License"
            license_names[f"CC-{terms}-{version}"] = [long_name]
    templates = [
        LicenseTemplate(spdx_id, passage) for spdx_id, passage in _PASSAGES.items()
    ]
    for spdx_id, aliases in license_names.items():
        variants = [
            notice.format(name) for notice in _NOTICES for name in [spdx_id, *aliases]
        ]
        variants.append(f"SPDX-License-Identifier: {spdx_id}")
        templates += [LicenseTemplate(spdx_id, variant) for variant in variants]
    return templates
