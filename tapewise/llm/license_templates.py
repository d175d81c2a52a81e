"""Notice templates for common licences, keyed by SPDX identifier.

Each entry lists the licence's short notices and the opening of its standard header or text. The standard
texts are in the ``license_texts`` directory, with paragraphs separated by a blank line.
"""

from importlib.resources import files

TEMPLATES = {
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        """This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International
        License.""",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2.",
        "GNU General Public License Version 2, June 1991",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version.""",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

STANDARD_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "license_texts").iterdir()
}

# Licences that share most of another licence's standard text and are distinguished by their title.
TITLE_VARIANTS = {
    "GPL-3.0": {
        "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007"
    },
    "CC-BY-SA-4.0": {
        "CC-BY-4.0": "Attribution 4.0 International Public License",
        "CC-BY-NC-4.0": "Attribution-NonCommercial 4.0 International Public License",
        "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives 4.0 International Public License",
        "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike 4.0 International Public License",
        "CC-BY-ND-4.0": "Attribution-NoDerivatives 4.0 International Public License",
    },
}

# This notice grants no licence, so any other licence found in the same text takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
