"""License notice templates, and synthetic labelled examples generated from them."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

# Labels for ordinary text and for notices of a license that is not listed here.
PROSE_LABEL = "prose"
UNKNOWN_LABEL = "unknown"

# Common license names, by license family.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": [
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "New BSD License",
        "BSD-style license",
    ],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-3.0", "LGPL-2.1"],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0", "Creative Commons Zero", "Unlicense"],
}

# Excerpts from the license texts and their standard headers.
NOTICE_SENTENCES = {
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "this permission notice shall be included in all copies or substantial portions",
    ],
    "MPL": ["If a copy of the MPL was not distributed with this file"],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
    ],
}

_NOTICE_PREFIXES = [
    "under",
    "under the",
    "under a",
    "terms of the",
    "License:",
    "License-Identifier:",
]
_VERBS = ["licensed", "released", "distributed", "available", "published"]
_SUBJECTS = [
    "",
    "",
    "This work is",
    "This program is",
    "The text is",
    "Copyright 2020 Ann Lee.",
]
_NOTICE_SUFFIXES = [
    "",
    "",
    ", version 3",
    ", Version 2.0",
    " 4.0",
    " 4.0 International License",
    " or later",
]

# Synthetic sentences that share vocabulary with license notices but grant no license.
_HARD_NEGATIVES = [
    "She studied at MIT and now works on software",
    "Wir kommen mit dem Zug",
    "The Apache server was released in 1995",
    "A driving license is required by law",
    "The general public may not enter without permission",
    "All seats are reserved and human rights apply",
    "Creative people meet on the commons",
    "The gnu is a lesser known animal",
    "Version 2.0 of this program is available",
    "The new work was published in 2020",
    "Mozilla and BSD users must copy the file",
    "Los derechos de todos, les droits de tous und alle Rechte",
    "The domain of this source is confidential",
]


def build_templates() -> dict[str, list[str]]:
    """Return the template phrases for each label. A real notice contains at least one of them."""
    templates = {
        UNKNOWN_LABEL: ["License-Identifier:", *(f"{verb} under" for verb in _VERBS)]
    }
    for family in sorted(LICENSE_NAMES | NOTICE_SENTENCES):
        prefixed_names = map(
            " ".join, itertools.product(_NOTICE_PREFIXES, LICENSE_NAMES.get(family, []))
        )
        templates[family] = [*prefixed_names, *NOTICE_SENTENCES.get(family, [])]
    return templates


def generate_labelled_examples(
    n_per_label: int = 200, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (paragraph, label) pairs of license notices and ordinary text.

    Notices vary in wording, and some have words dropped or unrelated text prepended.
    """
    rng = random.Random(seed)

    def make_notice(license_name: str) -> str:
        subject, verb, prefix = map(rng.choice, (_SUBJECTS, _VERBS, _NOTICE_PREFIXES))
        opening = "" if prefix.endswith(":") else f"{subject} {verb}"
        connector = "under the" if prefix.startswith("terms") else ""
        return f"{opening} {connector} {prefix} {license_name}{rng.choice(_NOTICE_SUFFIXES)}."

    def sample_negative() -> str:
        words = rng.choice(_HARD_NEGATIVES).split()
        start = rng.randrange(len(words)) * rng.randrange(2)
        return " ".join(words[start : start + rng.choice([1, 2, len(words)])])

    def add_noise(text: str) -> str:
        noisy_text = " ".join(word for word in text.split() if rng.random() > 0.02)
        return (
            f"{sample_negative()}. {noisy_text}" if rng.random() < 0.3 else noisy_text
        )

    for _ in range(n_per_label):
        for family in sorted(LICENSE_NAMES | NOTICE_SENTENCES):
            variants = [
                *map(make_notice, LICENSE_NAMES.get(family, [])),
                *NOTICE_SENTENCES.get(family, []),
            ]
            yield add_noise(rng.choice(variants)), family
        fake_name = "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6))
        yield add_noise(
            make_notice(fake_name + rng.choice(["", " License", " Public License"]))
        ), UNKNOWN_LABEL
        yield from ((sample_negative(), PROSE_LABEL) for _ in range(3))
        yield f"{rng.choice(_SUBJECTS)} {sample_negative()}. {sample_negative()}", PROSE_LABEL
