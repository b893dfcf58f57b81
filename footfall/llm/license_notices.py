"""Standard notices of common public licences, used as templates for the licence scan."""

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime import create_literal_table

TEMPLATE_SCHEMA = "license_id string, family string, text string"

# Short notices and distinctive sentences of each licence, keyed by SPDX id. The part of an id
# before its first hyphen is the licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "MIT": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Proprietary": ["All rights reserved"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# Full title and versions of each GNU licence.
GNU_LICENSES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
}

# Creative Commons licence terms, their valid combinations, and the current versions.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_LICENSES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
CREATIVE_COMMONS_VERSIONS = ["3.0", "4.0"]


def get_standard_notices() -> list[tuple[str, str]]:
    """Return every built-in template as a `(license_id, text)` pair."""
    notices = [
        (license_id, text) for license_id, texts in NOTICES.items() for text in texts
    ]
    for family, (title, versions) in GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            texts = [
                f"licensed under the {title}, version {short_version}",
                f"under the terms of the {title} as published by the Free Software Foundation, "
                f"either version {short_version} of the License",
            ]
            notices += [(f"{family}-{version}", text) for text in texts]
    for terms in CREATIVE_COMMONS_LICENSES:
        title = "-".join(CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in CREATIVE_COMMONS_VERSIONS:
            texts = [
                f"Licensed under CC {terms} {version}",
                f"Creative Commons {title} {version}",
            ]
            notices += [(f"CC-{terms}-{version}", text) for text in texts]
    return notices


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame.

    All GNU licences share one family because their wording is similar.
    """
    rows = []
    for license_id, text in get_standard_notices():
        family = license_id.partition("-")[0]
        family = "GNU" if family in GNU_LICENSES else family
        rows.append({"license_id": license_id, "family": family, "text": text})
    return create_literal_table(spark, rows, TEMPLATE_SCHEMA)
