"""The standard notices by which texts name their license, as their publishers word them."""

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]

# Full names of licenses as short notices give them; case and punctuation do not matter.
NAMES = {
    "MIT": ["MIT License", "under MIT"],
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache 2.0"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v. 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0"],
}
for short, full in (("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License")):
    NAMES[short] = [full, f"GNU {short}"]
    for version in ("2", "2.1", "3"):
        spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        NAMES[spdx] = [f"{name} {v}{version}" for name in (full, short, f"GNU {short}") for v in ("", "v", "version ")]
for kind, full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                   ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for version in ("2.0", "3.0", "4.0"):
        NAMES[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {full} {version}"]
