"""License names and text templates used for license detection."""

# Maps license names to labels. An exact phrase match on a name is enough to identify the license.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Maps common one-line notices and distinctive sentences from standard license headers to labels.
LICENSE_TEMPLATES = {
    "Released under the MIT License": "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction"
    ): "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Licensed under the GNU General Public License": "gpl",
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ): "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ): "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ): "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "Licensed under CC BY": "cc-by",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Licensed under Creative Commons Attribution": "cc-by",
    "Licensed under Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}
