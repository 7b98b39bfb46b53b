"""Text templates for license detection. Matching ignores case and punctuation."""

from typing import NamedTuple

PHRASE = "phrase"
NAME = "name"
NOTICE = "notice"


class Template(NamedTuple):
    """License text to match. Phrases and names match exactly; notices allow substituted, inserted or deleted words."""

    label: str
    text: str
    kind: str = NOTICE


# Short phrases that indicate a license family.
_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Common names for each license.
_NAMES = {
    "agpl": ("GNU Affero General Public License",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
        "Identifier: Apache-2.0",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "Identifier: GPL-2.0",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "Identifier: GPL-3.0",
    ),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "mit": ("MIT License", "License-Identifier: MIT"),
    "mpl-2.0": (
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "Identifier: MPL-2.0",
    ),
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)

# The opening words of each license's standard notice.
_NOTICES = {
    "agpl-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "gpl-2.0": _GNU_NOTICE.format("General", "2"),
    "gpl-3.0": _GNU_NOTICE.format("General", "3"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "lgpl-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "lgpl-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}

TEMPLATES = (
    *(Template(label, text, PHRASE) for label, text in _PHRASES.items()),
    *(Template(label, text, NAME) for label, texts in _NAMES.items() for text in texts),
    *(Template(label, text, NOTICE) for label, text in _NOTICES.items()),
)
