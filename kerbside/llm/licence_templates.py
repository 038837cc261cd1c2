"""Default templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the licence `label`.

    A match must contain all `key_phrases` verbatim and cover at least `min_coverage` of the
    template's IDF weight, with each matched word within `drift` positions of its expected position.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.7
    drift: int = 4

    @classmethod
    def phrase(cls, label: str, text: str) -> Template:
        """Create a template for a short mention that must match as an exact phrase."""
        return cls(label, text, (text,), min_coverage=1.0, drift=0)


# Common short licence names and SPDX identifiers.
MENTIONS = (
    Template.phrase("mit", "under the MIT License"),
    Template.phrase("mit", "SPDX-License-Identifier: MIT"),
    Template.phrase("apache-2", "Apache License, Version 2"),
    Template.phrase("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template.phrase("gpl-2", "GNU General Public License, version 2"),
    Template.phrase("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template.phrase("gpl-3", "GNU General Public License, version 3"),
    Template.phrase("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template.phrase("lgpl", "GNU Lesser General Public License"),
    Template.phrase("agpl", "GNU Affero General Public License"),
    Template.phrase("bsd", "SPDX-License-Identifier: BSD"),
    Template.phrase("mpl-2", "Mozilla Public License Version 2.0"),
    Template.phrase("cc0", "CC0 1.0"),
    Template.phrase("cc-by", "CC BY 4.0"),
    Template.phrase("cc-by", "Creative Commons Attribution 4.0"),
    Template.phrase("cc-by-sa", "CC BY-SA"),
    Template.phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template.phrase("cc-by-nc", "CC BY-NC"),
    Template.phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template.phrase("cc-by-nd", "CC BY-ND"),
    Template.phrase("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard notices, as published by the licence stewards.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        ("Apache License", "in compliance with"),
    ),
    *[
        Template(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ],
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = MENTIONS + NOTICES
