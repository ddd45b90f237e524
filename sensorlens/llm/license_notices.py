"""Labeled phrases and standard notice templates used for license detection."""

PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# One-line attributions, SPDX tags and key sentences from each license's recommended notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "Licensed under the Apache License"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    ("boost", "Distributed under the Boost Software License"),
    ("bsd", "Released under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("mpl", "SPDX-License-Identifier: MPL"),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form "
        "or by any means without the prior written permission of the publisher",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
