"""Default text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. ``license`` is its SPDX identifier, if it has one."""

    license: str
    text: str


# One-line notices.
_NOTICES = [
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("MIT", "Released under the MIT License"),
    LicenseTemplate("MIT", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "Distributed under the MIT License"),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    LicenseTemplate("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    LicenseTemplate("AGPL-3.0", "GNU Affero General Public License, version 3"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, Version 2.0"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
]

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License grant paragraphs as they appear in source file headers.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_TEXT_TEMPLATES = [
    *_NOTICES,
    *(
        LicenseTemplate(f"CC-{abbrev}-4.0", f"under CC {abbrev} 4.0")
        for abbrev in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(f"CC-{abbrev}-4.0", f"Creative Commons {name} 4.0")
        for abbrev, name in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("GPL-2.0-or-later", _GNU_HEADER.format("General", "2")),
    LicenseTemplate("GPL-3.0-or-later", _GNU_HEADER.format("General", "3")),
    LicenseTemplate("LGPL-2.1-or-later", _GNU_HEADER.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0-or-later", _GNU_HEADER.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0-or-later", _GNU_HEADER.format("Affero General", "3")),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
]
_SPDX_IDENTIFIERS = sorted(
    {template.license for template in _TEXT_TEMPLATES} - {"All-Rights-Reserved"}
)

TEMPLATES = [
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
]
