"""Default reference texts for license scanning."""

# The opening text or standard notice of each public license, keyed by SPDX identifier.
STANDARD_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "GPL-2.0": """
        This program is free software; you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.
    """,
    "GPL-3.0": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.
    """,
    "LGPL-2.1": """
        This library is free software; you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.
    """,
    "LGPL-3.0": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.
    """,
    "AGPL-3.0": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.
    """,
}
STANDARD_NOTICES["BSD-3-Clause"] = STANDARD_NOTICES["BSD-2-Clause"] + """
        3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.
    """

# License names used in one-line notices, and the prefixes that introduce them.
COMMON_NAMES = {
    "MIT": "the MIT License",
    "MIT-0": "the MIT No Attribution License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-4.0": f"CC {terms} 4.0"
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}
NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

NOTICES = (
    *STANDARD_NOTICES.items(),
    *(
        (spdx, f"{prefix} {name}")
        for spdx, name in COMMON_NAMES.items()
        for prefix in NOTICE_PREFIXES
    ),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in STANDARD_NOTICES | COMMON_NAMES
    ),
    ("All-Rights-Reserved", "All rights reserved"),
)
