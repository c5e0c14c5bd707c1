"""Built-in catalogue of short open-source licence texts and common one-line notices.

Licences are named by their SPDX identifiers.
"""

from collections.abc import Iterator
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The opening paragraphs of the standard file headers of longer licences.
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

RESERVED = "All rights reserved."
FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER,
    "0BSD": ISC_GRANT + ISC_DISCLAIMER,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
}

# Licence families with their full names and versions.
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
FAMILIES = {
    "Apache": ("Apache License", ("1.1", "2.0")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "CC0": ("Creative Commons Zero", ("1.0",)),
    "CC-BY": ("Creative Commons Attribution", CREATIVE_COMMONS_VERSIONS),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", CREATIVE_COMMONS_VERSIONS),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        CREATIVE_COMMONS_VERSIONS,
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        CREATIVE_COMMONS_VERSIONS,
    ),
}
SUBJECTS = ("", "This work is", "This project is", "This software is")
VERBS = ("licensed", "released", "distributed")
ARTICLES = ("", "the", "the terms of the")


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield a (licence identifier, text) pair for every catalogue entry."""
    for licence, text in FULL_TEXTS.items():
        titles = (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        )
        yield from (
            (licence, f"{title}\n{reserved}\n{text}")
            for title, reserved in product(titles, ("", RESERVED))
        )
        yield from _generate_notices(licence, [licence, f"{licence} License"])
    for family, (name, versions) in FAMILIES.items():
        for version in versions:
            numbers = dict.fromkeys([version, version.removesuffix(".0")])
            prefixes = (
                f"{family} ",
                f"{family} v",
                f"{name} ",
                f"{name} v",
                f"{name}, version ",
            )
            yield from _generate_notices(
                f"{family}-{version}",
                [prefix + number for prefix, number in product(prefixes, numbers)],
            )
            if name.startswith("GNU"):
                yield f"{family}-{version}-or-later", GNU_HEADER.format(
                    name=name, version=version.removesuffix(".0")
                )
    yield from [
        ("Apache-2.0", APACHE_HEADER),
        ("Unlicense", UNLICENSE_HEADER),
        ("LicenseRef-Reserved", RESERVED),
    ]


def _generate_notices(licence: str, names: list[str]) -> Iterator[tuple[str, str]]:
    yield licence, f"SPDX-License-Identifier: {licence}"
    for subject, verb, article, name in product(SUBJECTS, VERBS, ARTICLES, names):
        yield licence, f"{subject} {verb} under {article} {name}."
