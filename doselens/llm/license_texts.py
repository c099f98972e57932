"""Licence names, clauses and notice templates, used to train the classifier and confirm its predictions."""

# Common names and aliases for each licence family.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "Affero GPL", "AGPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-style license",
    ),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC License", "License-Identifier: ISC"),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
        "LGPLv3",
    ),
    "MIT": (
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "under MIT",
        "License-Identifier: MIT",
    ),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "derechos reservados",
    ),
    "public-domain": (
        "CC0",
        "Creative Commons Zero",
        "The Unlicense",
        "the public domain",
    ),
}

# Distinctive clauses from the published licence texts.
CLAUSES = {
    "Apache": (
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "No part of this publication may be reproduced, distributed or transmitted in any form without prior "
        "written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Notice templates with a placeholder for the licence name, and version suffixes to append to the name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} International License.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "Copyright (c) 2020 The Authors. {}.",
    "SPDX-License-Identifier: {}",
)
VERSIONS = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    ", Version 2.0",
    ", version 3",
    " v2.1 or later",
)

# Examples for the unknown class: licences outside the supported families, and prose that only resembles a notice.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Government Licence",
    "European Union Public Licence",
    "SIL Open Font License",
    "Common Development and Distribution License",
    "zlib License",
    "Open Database License",
    "Server Side Public License",
    "Microsoft Reciprocal License",
    "Academic Free License",
)
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license there.",
    "The Apache helicopter was shown to the general public.",
    "All seats are reserved, and all children have rights.",
    "He was released under supervision after two years.",
    "The House of Commons debated creative industries and attribution of blame.",
    "A gnu is a lesser known antelope.",
    "Send it by post and cc the office in Raleigh, NC.",
    "The pub is licensed to sell beer under the terms of its lease.",
    "Register a domain and make the library public.",
    "Mozilla released version 3.0 of its software free of charge, also for BSD.",
    "Permission was granted to copy the documentation.",
    "This work is part of a larger study of the law.",
)
