"""Notice templates for common licences. Braces mark the required key phrases."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and its label. ``base`` templates are reported even inside another match."""

    label: str
    text: str
    base: bool = False


_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {{GNU {}"
    "General Public License}} as published by the Free Software Foundation, either {{version {}}} "
    "of the License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "{Redistribution and use in source and binary forms}, with or without modification, are "
    "permitted provided that the following conditions are met: {Redistributions of source code} "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{Redistributions in binary form} must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT License}", base=True),
    LicenseTemplate("apache-2", "{Apache License, Version 2}", base=True),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", base=True),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("apache-2", "{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate("gpl-2", _GNU_GRANT.format("", "2")),
    LicenseTemplate("gpl-2", "under the {GNU General Public License}, {version 2}"),
    LicenseTemplate("gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3", _GNU_GRANT.format("", "3")),
    LicenseTemplate("gpl-3", "under the {GNU General Public License}, {version 3}"),
    LicenseTemplate("gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate("lgpl-2.1", _GNU_GRANT.format("Lesser ", "2.1")),
    LicenseTemplate("lgpl-3", _GNU_GRANT.format("Lesser ", "3")),
    LicenseTemplate("agpl-3", _GNU_GRANT.format("Affero ", "3")),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "bsd-3-clause",
        _BSD_CONDITIONS
        + " {Neither the name} of the copyright holder nor the names of its "
        "contributors may be used to {endorse or promote products} derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with "
        "or without fee} is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl-2", "is subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
