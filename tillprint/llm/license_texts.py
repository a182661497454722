"""Text templates matched by the licence scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text with its licence label and similarity threshold. A threshold of 1 requires every word to match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


# Phrases that identify a licence family anywhere in a text.
MARKERS = (
    Template("cc by", "cc-by", "CC BY"),
    Template("general public license", "gpl", "General Public License"),
    Template("all rights reserved", "reserved", "All rights reserved"),
)

# Names of common licences, with labels based on their SPDX identifiers.
NAMES = tuple(
    Template(text.lower(), label, text)
    for label, text in (
        ("agpl", "Affero General Public License"),
        ("apache-2.0", "Apache License, Version 2.0"),
        ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ("bsd", "BSD 2-Clause"),
        ("bsd", "BSD 3-Clause"),
        ("cc-by", "Creative Commons Attribution"),
        ("cc-by-nc", "CC BY-NC"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc0-1.0", "CC0 1.0"),
        ("gpl-2.0", "General Public License, version 2"),
        ("gpl-3.0", "General Public License, version 3"),
        ("lgpl", "Lesser General Public License"),
        ("mit", "MIT License"),
        ("mit", "SPDX-License-Identifier: MIT"),
        ("mpl", "Mozilla Public License"),
    )
)

# Opening sentences of standard notices, fuzzy-matched because they are often re-wrapped, shortened or reworded.
NOTICES = tuple(
    Template(f"{label} notice", label, text, min_similarity=0.7)
    for label, text in (
        (
            "apache-2.0",
            """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
            compliance with the License. You may obtain a copy of the License at""",
        ),
        (
            "bsd",
            """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met""",
        ),
        (
            "gpl",
            """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            General Public License as published by the Free Software Foundation""",
        ),
        (
            "isc",
            """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
            fee is hereby granted""",
        ),
        (
            "mit",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction""",
        ),
        (
            "mpl",
            """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
            MPL was not distributed with this file, You can obtain one at""",
        ),
        (
            "unlicense",
            """This is free and unencumbered software released into the public domain. Anyone is free to copy,
            modify, publish, use, compile, sell, or distribute this software""",
        ),
    )
)

TEMPLATES = MARKERS + NAMES + NOTICES
