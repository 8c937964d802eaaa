"""Licence names and standard notices matched by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a licence. Square brackets mark mandatory key phrases; a template needs at least one."""

    label: str
    name: str
    text: str


# Unversioned names of the four most common licence families.
BASE_NAMES = (
    Template("gpl", "gpl name", "[GNU General Public License]"),
    Template("apache", "apache name", "[Apache License]"),
    Template("cc-by", "cc-by name", "[CC BY]"),
    Template("mit", "mit name", "[MIT License]"),
)

# Additional names, versions and SPDX tags.
OTHER_NAMES = (
    Template("gpl-2.0", "gpl 2 name", "[GNU General Public License, version 2]"),
    Template("gpl-3.0", "gpl 3 name", "[GNU General Public License, version 3]"),
    Template("lgpl", "lgpl name", "[GNU Lesser General Public License]"),
    Template("agpl", "agpl name", "[GNU Affero General Public License]"),
    Template("gfdl", "gfdl name", "[GNU Free Documentation License]"),
    Template("apache-2.0", "apache 2 name", "[Apache License, Version 2.0]"),
    Template("mpl", "mpl name", "[Mozilla Public License]"),
    Template("epl", "epl name", "[Eclipse Public License]"),
    Template("cc-by", "cc-by long name", "[Creative Commons Attribution]"),
    Template("cc-by-sa", "cc-by-sa name", "[CC BY-SA]"),
    Template("cc-by-nc", "cc-by-nc name", "[CC BY-NC]"),
    Template("cc-by-nd", "cc-by-nd name", "[CC BY-ND]"),
    Template("cc0", "cc0 name", "[CC0 1.0]"),
    Template("gpl", "gpl tag", "[SPDX-License-Identifier: GPL]"),
    Template("apache", "apache tag", "[SPDX-License-Identifier: Apache]"),
    Template("mit", "mit tag", "[SPDX-License-Identifier: MIT]"),
    Template("bsd", "bsd tag", "[SPDX-License-Identifier: BSD]"),
    Template("all-rights-reserved", "reservation", "[All rights reserved]"),
)

# The opening words of each licence's standard notice.
NOTICES = (
    Template(
        "mit",
        "mit notice",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "apache-2.0",
        "apache 2 notice",
        'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file [except in '
        "compliance with the License]. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "gpl notice",
        "This program is free software: you can [redistribute it and/or modify] it under the terms of the [GNU "
        "General Public] License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "bsd notice",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "isc notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is "
        "hereby granted], provided that the above [copyright notice] and this permission notice appear in all copies",
    ),
    Template(
        "mpl-2.0",
        "mpl 2 notice",
        "This Source Code Form is [subject to the terms] of the [Mozilla Public License, v. 2.0]. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "unlicense notice",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
