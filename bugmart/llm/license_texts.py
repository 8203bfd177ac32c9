"""License names, notice templates, and the training examples generated from them."""

from __future__ import annotations

import random
import re

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


def _versioned_names(name: str, *versions: str) -> tuple[str, ...]:
    """Return the common variants of a GNU license's short name for the given versions."""
    patterns = ("{}v{short}", "{} v{short}", "{}-{full}-only", "{}-{full}-or-later")
    variants = (
        pattern.format(name, short=version.removesuffix(".0"), full=version)
        for version in versions
        for pattern in patterns
    )
    return (f"GNU {name}", name, *variants)


# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License",
        "Apache-2.0",
    ),
    "MIT": ("MIT License", "MIT Licence", "Expat License", "MIT"),
    "BSD": ("BSD License", "3-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"),
    "ISC": ("ISC License", "ISC Licence", "ISC"),
    "MPL": ("Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License 2.0", "Eclipse Public License", "EPL-2.0"),
    "Artistic": ("Artistic License 2.0", "Artistic License", "Artistic-2.0"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU General Public License",
        *_versioned_names("GPL", "2.0", "3.0"),
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        *_versioned_names("LGPL", "2.1", "3.0"),
    ),
    "AGPL": ("GNU Affero General Public License", *_versioned_names("AGPL", "3.0")),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL-1.3-or-later"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC-BY-3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC-BY-NC-ND-3.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0-1.0",
        "Unlicense",
    ),
}

# Sentence templates that declare a license by name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright the authors. All rights reserved. Licensed under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: LicenseRef OR {}",
)

# Sentence templates that mention a license without granting it.
NEGATIVE_TEMPLATES = (
    "This project is not licensed under the {}.",
    "It is not released under {}.",
    "The text is no longer available under the {}.",
    "The code was never distributed under the terms of the {}.",
    "He wrote the {} in that year.",
    "They wrote the {} together.",
    "She read the {} with a lawyer.",
)

# Distinctive sentences from standard license notices and license texts.
NOTICES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {name} Public License as published by the Free Software Foundation",
        )
        for family, name in (
            ("GPL", "GNU General"),
            ("LGPL", "GNU Lesser General"),
            ("AGPL", "GNU Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Copyright the publisher. All rights reserved.",
        "All rights reserved worldwide.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Real and synthetic names and sentences that resemble those above but match no listed family.
OTHER_LICENSE_NAMES = (
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License 1.0",
    "European Union Public Licence 1.2",
    "Microsoft Public License",
    "Open Database License",
    "Python Software Foundation License, version 2",
    "SIL Open Font License, Version 1.1",
    "zlib License",
    "BSL-1.0",
    "OSL-3.0",
    "License",
    "same license",
    "Example Public License, version 2.0",
    "Community Research License 1.0",
    "General Data License, version 3",
    "International Trade Act",
    "new label",
)
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "Der Zug fährt mit Strom und nicht mit Kohle.",
    "The Apache server logs every request.",
    "Install Apache Spark, version 2.0 or later.",
    "A gnu is a large antelope.",
    "The general public may visit free of charge.",
    "He lost his driving license last year.",
    "Only a licensed electrician may do this work.",
    "All tables were reserved, and so were all rooms.",
    "Human rights belong to all.",
    "The BSD kernel is written in C.",
    "The engine has 400 cc and is made by hand.",
    "Creative writing is taught in the House of Commons library.",
    "The domain is public but the source code is not.",
)


def templates() -> list[tuple[str, str]]:
    """Return a ``(family, text)`` pair for every notice that identifies a license family."""
    declarations = [
        (family, template.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    return declarations + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]


def examples() -> list[tuple[str, str]]:
    """Generate labeled examples: templates, notices with word dropout, and ``UNKNOWN`` negatives.

    Negatives include license words in isolation and in random order, so that only complete phrases
    count as evidence, plus sentences that negate or merely mention a license. A full license name
    on its own is treated as a title and counts as a positive.
    """
    rng = random.Random(0)
    positives = templates()
    for family, texts in NOTICES.items():
        for words in [text.split() for text in texts] * 6:
            kept_indices = sorted(
                rng.sample(range(len(words)), len(words) - len(words) // 6)
            )
            positives.append((family, " ".join(words[i] for i in kept_indices)))
    words = sorted(
        {word for _, text in positives for word in re.findall(r"\w+", text.lower())}
    )
    random_phrases = [
        " ".join(rng.sample(words, 2 + n % 10)) for n in range(len(positives))
    ]
    negatives = [
        template.format(name)
        for name in OTHER_LICENSE_NAMES
        for template in NOTICE_TEMPLATES
    ]
    negatives = [text for text in negatives if "reserved" not in text]
    for family, names in LICENSE_NAMES.items():
        for name in names:
            is_full_name = "License" in name
            selected_templates = (
                NEGATIVE_TEMPLATES
                if is_full_name
                else rng.sample(NEGATIVE_TEMPLATES, 2)
            )
            negatives += [template.format(name) for template in selected_templates]
            positives += [(family, name)] * is_full_name
    return positives + [
        (UNKNOWN, text)
        for text in (*words, *random_phrases, *negatives, *HARD_NEGATIVES)
    ]
