"""Default license notice templates for the license scanner."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``key_phrase`` distinguishes it from similar licenses and must match in full."""

    license: str
    category: str
    text: str
    key_phrase: str


# Maps each SPDX identifier to its category, followed by the names used for the license in notices.
_LICENSE_NAMES = {
    "0BSD": ("permissive", "Zero-Clause BSD License"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
    ),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("permissive", "under the ISC License"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "under the MIT License", "terms of the MIT License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
}

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {key} of the License, or (at "
    "your option) any later version."
)
_GNU_KEY_PHRASE = "GNU {kind} Public License as published by the Free Software Foundation, either version {version}"
_GNU_KEY_PHRASES = {
    "AGPL-3.0": _GNU_KEY_PHRASE.format(kind="Affero General", version="3"),
    "GPL-2.0": _GNU_KEY_PHRASE.format(kind="General", version="2"),
    "GPL-3.0": _GNU_KEY_PHRASE.format(kind="General", version="3"),
    "LGPL-2.1": _GNU_KEY_PHRASE.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_KEY_PHRASE.format(kind="Lesser General", version="3"),
}

# Grant clauses of licenses that are usually quoted rather than named, plus the standard "all rights reserved" notice.
_GRANT_TEMPLATES = (
    LicenseTemplate(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "source and binary forms",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "with or without fee",
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "free of charge",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate(
        "All-Rights-Reserved", "reserved", "All rights reserved.", "All rights reserved"
    ),
)


def _build_notice_templates() -> list[LicenseTemplate]:
    return [
        LicenseTemplate(spdx_id, category, notice, notice)
        for spdx_id, (category, *names) in _LICENSE_NAMES.items()
        for notice in (*names, f"SPDX-License-Identifier: {spdx_id}")
    ]


DEFAULT_TEMPLATES = (
    *_build_notice_templates(),
    *(
        LicenseTemplate(spdx_id, "copyleft", _GNU_HEADER.format(key=key), key)
        for spdx_id, key in _GNU_KEY_PHRASES.items()
    ),
    *_GRANT_TEMPLATES,
)
