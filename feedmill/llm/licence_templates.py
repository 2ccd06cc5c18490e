"""Standard notice and grant templates for common licences, by SPDX identifier."""

# Common formats for a notice that refers to a licence by name.
_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)

_LICENCE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

_GNU_GRANT = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

# Grant paragraphs, taken from each licence's text or recommended file header.
_GRANTS = (
    ("AGPL-3.0", _GNU_GRANT.format("program", "Affero General", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-2-Clause", _BSD_GRANT.partition(":")[0]),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("GPL-2.0", _GNU_GRANT.format("program", "General", "2")),
    ("GPL-3.0", _GNU_GRANT.format("program", "General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_GRANT.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_GRANT.format("library", "Lesser General", "3")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (licence, notice_format.format(name))
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for notice_format in _NOTICE_FORMATS
    ),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _LICENCE_NAMES),
    *_GRANTS,
)
