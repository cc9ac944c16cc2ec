"""Standard license notice templates, labeled with SPDX identifiers where they exist."""

from __future__ import annotations

# Creative Commons license conditions, keyed by abbreviation.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU license titles and versions, as they appear in notices.
GNU = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GFDL-1.2": ("Free Documentation License", "1.2"),
    "GFDL-1.3": ("Free Documentation License", "1.3"),
}

_GNU_NOTICE = "GNU {} as published by the Free Software Foundation, either version {}"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

# (license, text) pairs, where the text is a short notice or an opening paragraph.
NOTICES = (
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be"
        " copied, such that the Copyright Holder maintains some semblance of artistic control",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (name, f"GNU {title}, version {version}")
        for name, (title, version) in GNU.items()
    ),
    *(
        (name, _GNU_NOTICE.format(title, version))
        for name, (title, version) in GNU.items()
    ),
    *(
        (f"CC-{abbreviation}-{version}", f"{wording} {version}")
        for abbreviation, full_name in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for wording in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
    ("All-Rights-Reserved", "All rights reserved."),
)

TEMPLATES = (
    *NOTICES,
    *((name, f"SPDX-License-Identifier: {name}") for name in dict(NOTICES[:-1])),
)
