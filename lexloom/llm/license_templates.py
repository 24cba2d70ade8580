"""Text templates used to detect licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for the licence `label`. Key phrases must match exactly and default to the whole text.

    Other words may be missing or replaced, which lowers the score from its maximum, `weight`.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    weight: float = 1.0


# Licence family names. These may be passing mentions, so they are weighted lower than full notices.
FAMILY_NAMES = (
    Template("mit", "MIT License", weight=0.5),
    Template("apache", "Apache License", weight=0.5),
    Template("gpl", "General Public License", weight=0.5),
)

_GNU_GRANT = "under the terms of the GNU General Public License as published by the Free Software Foundation, either"

# Standard notices and opening sentences of public licences, and their SPDX identifiers.
NOTICES = (
    Template(
        "agpl",
        "the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        ("Redistribution and use", "binary forms"),
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    Template(
        "cc-by",
        "a Creative Commons Attribution 4.0 International License",
        ("Commons Attribution 4.0",),
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General", "version 2"),
    ),
    Template(
        "gpl-2.0",
        f"{_GNU_GRANT} version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
    ),
    Template(
        "gpl-3.0",
        f"{_GNU_GRANT} version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("Permission to use", "with or without fee"),
    ),
    Template(
        "lgpl",
        "the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Template("mit", "Released under the MIT License", ("under the MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("hereby granted, free of charge", "obtaining a copy"),
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
