"""Reference texts used to train the licence classifier and verify its predictions."""

# Standard notices, opening clauses and common short forms, keyed by licence family.
NOTICE_TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "This project is distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one from Mozilla.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution 3.0 Unported License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Text is available under the Creative Commons Attribution-NoDerivs 3.0 Unported License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Text is available under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
    ),
}

# Notices that grant or name a licence outside the families above.
UNKNOWN_LICENCE_NOTICES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Licensed under the European Union Public Licence.",
    "This work is licensed under the Open Government Licence, version 3.",
    "Released under the Artistic License.",
    "Released under the zlib license.",
    "This database is made available under the Open Database License.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License.",
    "Use of this software is governed by the end user license agreement.",
    "This project is licensed under the terms found in the LICENSE file.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: ISC",
)

# Hard negatives: ordinary sentences that share vocabulary with licence notices.
NEGATIVE_EXAMPLES = (
    "The general public can use the library free of charge.",
    "A later version of the program was released in 2 or 3 countries.",
    "She went to work at MIT after her creative writing project was published.",
    "All seats are reserved, and you should have received a copy of the ticket.",
    "The foundation defends human rights under international law.",
    "The Apache server reads this file and the source code of any software on it.",
    "You may not use the pool without permission, subject to weather conditions.",
    "The House of Commons met to discuss the terms of the agreements.",
    "Er kam mit dem Zug, sa valise est under the seat.",
    "The pilot lost a license and had to find other work.",
    "A gnu is a large antelope that can be found in the open.",
    "This text is available in binary form from the author, version 4.0 or 1.0.",
    "Either option is strictly a matter for the person who holds the domain.",
)

# Words too common to help identify a licence.
STOP_WORDS = (
    "a an and any are as at be by can for from has have if in is it of on one or that the this to was with"
).split()
