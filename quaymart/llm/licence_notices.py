"""Licence templates and hard negatives for training the licence classifier and matching paragraphs."""

# Standard notices and characteristic sentences of public licences, keyed by licence family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": ("SPDX-License-Identifier: CC-BY-4.0",),
    "CC-BY-SA": ("SPDX-License-Identifier: CC-BY-SA-4.0",),
    "CC-BY-NC": ("SPDX-License-Identifier: CC-BY-NC-4.0",),
    "CC-BY-ND": ("SPDX-License-Identifier: CC-BY-ND-4.0",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Licence names and grant phrases, which are combined to generate additional templates.
NAMES = {
    "Apache": ("the Apache License 2.0", "the Apache 2.0 license"),
    "MIT": ("the MIT License", "the MIT licence"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License 2.0", "the MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
GRANTS = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
)

# Synthetic sentences that use licence vocabulary but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a valid driver's license to rent a car.",
    "The restaurant is licensed to sell wine under the terms of the local law.",
    "The film was released under a different title in the same year.",
    "The Apache helicopter was shown to the general public for the first time.",
    "They studied computer science at MIT and wrote a thesis on free software.",
    "The gnu is a large antelope that lives on the plains.",
    "All seats are reserved, and all rights of way must be kept clear.",
    "Human rights are not reserved for any person or group.",
    "Version 2.0 of this program is faster, and version 3 is planned.",
    "Mozilla published a new version of the browser for the public.",
    "A creative use of the commons is subject to permission of the owner.",
    "Please cc me by noon if you have received a copy of this file.",
    "The source code and documentation files can be found in the library.",
    "This work is distributed in parts, with or without a notice.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The domain name was released to the public free of charge.",
)


def build_templates() -> list[tuple[str, str]]:
    """Return `(family, text)` templates for all notices and all combinations of grant phrase and licence name."""
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    licence_names = [
        (family, name) for family, names in NAMES.items() for name in names
    ]
    return notices + [
        (family, f"{grant} {name}.")
        for family, name in licence_names
        for grant in GRANTS
    ]
