"""Known license families and synthetic labelled paragraphs for bootstrapping a classifier."""

from collections.abc import Mapping
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chattrail.llm.common.frames import create_literal_df

UNKNOWN_LICENSE = "unknown"


class LicenseFamily(NamedTuple):
    """A license family's ``names`` as used in notices, and ``passages`` that identify it on their own."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


# Common names and distinctive sentences from the public license texts and their standard headers.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPL license",
            "GPLv2",
            "GPLv3",
        )
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPL license",
        )
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPL license")
    ),
    "MPL": LicenseFamily(("Mozilla Public License", "MPL-2.0")),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL-1.0", "EPL-2.0")),
    "CC-BY": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC BY", "Creative Commons Attribution")
    ),
    "CC-BY-SA": LicenseFamily(
        ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike")
    ),
    "CC-BY-ND": LicenseFamily(
        ("CC BY-ND 4.0", "CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC 4.0",
            "CC BY-NC",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

_NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "The text is available under a {} license.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
)
# Sentences that share vocabulary with license notices but do not grant a license.
_HARD_NEGATIVES = (
    "She renewed her driver's license last week.",
    "He studied at MIT and moved to the general public sector.",
    "Wir fahren mit dem Zug.",
    "The Apache server was upgraded to version 2.0.",
    "Mozilla released version 3 to the public.",
    "All seats are reserved, and all have the same rights.",
    "Send a copy by mail and cc the whole team.",
    "The House of Commons debated creative industries.",
    "A gnu crossed the plain during the eclipse.",
    "BSD and GNU tools differ in their options.",
    "Permission to use the hall is granted free of charge.",
    "The domain name was sold at a public auction.",
)


def _generate_example(
    rng: Random, families: Mapping[str, LicenseFamily]
) -> tuple[str, str]:
    def generate_noise(max_words: int) -> str:
        words = (
            "".join(rng.choices(ascii_lowercase, k=6))
            for _ in range(rng.randint(0, max_words))
        )
        return " ".join(
            rng.choice((word, rng.choice(rng.choice(_HARD_NEGATIVES).split())))
            for word in words
        )

    def generate_notice(name: str) -> str:
        version = rng.choice(
            (
                "",
                "",
                "",
                ", version 3",
                ", Version 2.0",
                " 4.0 International",
                " or later",
            )
        )
        return rng.choice(_NOTICE_TEMPLATES).format(name + version)

    if rng.random() < 0.3:
        suffix = rng.choice((" License", " Public License", "-1.0"))
        fake_name = "".join(rng.choices(ascii_lowercase, k=5)) + suffix
        family = UNKNOWN_LICENSE
        text = rng.choice(
            (
                generate_notice(fake_name),
                rng.choice(_HARD_NEGATIVES),
                generate_noise(30),
            )
        )
    else:
        family = rng.choice(sorted(families))
        names, passages = families[family]
        text = rng.choice([*map(generate_notice, names), *passages])
        if names and rng.random() < 0.1:
            text = f"Copyright {rng.randint(1990, 2030)} {generate_noise(2)}. All rights reserved. {text}"
    return family, f"{generate_noise(3)} {text} {generate_noise(3)}"


def generate_training_paragraphs(
    spark: SparkSession,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    count: int = 3000,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic ``family`` and ``text`` rows, labelling noise, hard negatives and fake licenses ``UNKNOWN_LICENSE``."""
    rng = Random(seed)
    return create_literal_df(
        spark,
        (_generate_example(rng, families) for _ in range(count)),
        "family string, text string",
    )
