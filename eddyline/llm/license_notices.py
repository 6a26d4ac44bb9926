"""Default templates for the license scan: boilerplate from widely used license notices."""

NOTICES = {
    "agpl": (
        "licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-nc": ("under CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("under CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gfdl": ("under the terms of the GNU Free Documentation License",),
    "gpl": (
        "licensed under the GNU General Public License",
        "terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "lgpl": (
        "licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
