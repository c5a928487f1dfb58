"""Default training templates for the licence scanner. Callers can supply their own templates instead."""

# Names and aliases for each licence family.
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "the AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "a BSD-style license",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GFDL": ("the GNU Free Documentation License", "GFDL-1.3"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "MIT", "an MIT-style license"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0-1.0", "the Unlicense"),
}

# Licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Distributed under the terms of {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

_FREE_SOFTWARE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation"
)

# Standard passages from each family's licence text or notice.
PASSAGES = {
    "AGPL": (_FREE_SOFTWARE.format("program", "GNU Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    "GPL": (_FREE_SOFTWARE.format("program", "GNU General Public License"),),
    "LGPL": (_FREE_SOFTWARE.format("library", "GNU Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "The Apache web server was restarted at noon.",
    "He was licensed under the state medical act.",
    "The prisoner was released under the terms of the treaty.",
    "Food was distributed under the supervision of the general public.",
    "You need a driving license, version 2 of the form and a copy of this document.",
    "The gnu is an antelope, and BSD is an operating system.",
    "All seats are reserved, and all human rights are equal.",
    "The House of Commons debated creative attribution in international law.",
    "This work is available to the public free of charge.",
)


def standard_templates() -> dict[str, list[str]]:
    """Return all built-in notice templates, keyed by licence family."""
    grants = {
        family: [grant.format(name) for name in names for grant in GRANT_TEMPLATES]
        for family, names in LICENSE_NAMES.items()
    }
    return {
        family: [*grants.get(family, ()), *PASSAGES.get(family, ())]
        for family in sorted({*LICENSE_NAMES, *PASSAGES})
    }
