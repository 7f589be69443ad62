"""Default text templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text that identifies a licence. ``kind`` is the match type reported in the findings."""

    label: str
    kind: str
    text: str


# Standard names of the four most common licences.
COMMON_NAMES = (
    Template("gpl", "common name", "GNU General Public License"),
    Template("apache", "common name", "Apache License"),
    Template("cc-by", "common name", "CC BY"),
    Template("mit", "common name", "MIT License"),
)

# Names of their variants and of other licences.
OTHER_NAMES = (
    Template("lgpl", "name", "GNU Lesser General Public License"),
    Template("agpl", "name", "GNU Affero General Public License"),
    Template("gfdl", "name", "GNU Free Documentation License"),
    Template("cc-by", "name", "Creative Commons Attribution"),
    Template("cc-by-sa", "name", "CC BY-SA"),
    Template("cc-by-nc", "name", "CC BY-NC"),
    Template("cc-by-nd", "name", "CC BY-ND"),
    Template("cc0", "name", "CC0 1.0"),
    Template("mpl", "name", "Mozilla Public License"),
    Template("epl", "name", "Eclipse Public License"),
    Template("bsd", "name", "BSD License"),
    Template("isc", "name", "ISC License"),
)

# Grant clauses and standard notices of public licences, in their published wording.
NOTICES = (
    Template(
        "mit",
        "notice",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "apache",
        "notice",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    Template(
        "gpl",
        "notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    Template(
        "lgpl",
        "notice",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    ),
    Template(
        "agpl",
        "notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    ),
    Template(
        "bsd",
        "notice",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    ),
    Template(
        "isc",
        "notice",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl",
        "notice",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    Template(
        "unlicense",
        "notice",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
