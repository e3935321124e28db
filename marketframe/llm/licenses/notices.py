"""Licence families, notice templates and negative examples for the licence classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The licence names and standard notice passages of a licence family."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return the standard passages plus each grant template filled in with each name."""
        return [
            *self.passages,
            *(
                template.format(name)
                for name in self.names
                for template in GRANT_TEMPLATES
            ),
        ]


# Sentences that grant a named licence.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Published under {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is made available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Names and SPDX identifiers of common licences, with excerpts from their standard notices.
LICENSE_FAMILIES = {
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Affero General "
            "Public License as published by the Free Software Foundation",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache License",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "The ASF licenses this file to you under the Apache License, Version 2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "Creative Commons Attribution 4.0 International License",
            "CC BY 4.0",
            "CC BY 3.0",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial-ShareAlike License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives License",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "CC BY-NC",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "CC BY-ND 4.0",
            "CC BY-ND",
        )
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "CC BY-SA 4.0",
            "CC BY-SA",
        )
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License, version 3",
            "GNU General Public License, version 2",
            "GNU General Public License",
            "GNU GPL",
            "GPL-3.0",
            "GPL-2.0",
            "GPLv3",
            "GPLv2",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL-3.0", "LGPL-2.1"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
            "Public License as published by the Free Software Foundation",
        ),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License 2.0", "Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# A copyright line that often precedes a licence grant and does not override it.
COPYRIGHT_LINE = "Copyright the authors. All rights reserved."

# Licences outside the listed families. Their grants must be classified as unknown.
OTHER_LICENSES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "Open Government Licence 3.0",
    "same license as the rest",
    "zlib License",
)

# Hard negatives: sentences that mention a licence or use similar wording without granting one.
MENTION_TEMPLATES = (
    "Have you read the {}?",
    "The article compares the {} with other licenses.",
    "Many lawyers have written about the {}.",
    "This work is not licensed under the {}.",
)
HARD_NEGATIVES = (
    "Drivers must be licensed under the law of the state.",
    "The report was released under pressure from the general public.",
    "All seats are reserved, and all rights of way are marked.",
    "Permission is granted to any person who asks.",
    "Version 2.0 of the software is free of charge.",
    "This work is published in version 3 and 4.0 by the project.",
)
