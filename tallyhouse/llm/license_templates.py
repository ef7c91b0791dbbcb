"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for license ``label``, allowing edits to ``tolerance`` percent of its words."""

    label: str
    text: str
    tolerance: int = 20


# Short declarations, which must match word for word.
DECLARATIONS = (
    Template("mit", "under the MIT license", 0),
    Template("apache-2", "Apache License, Version 2", 0),
    Template("cc-by-nc", "CC BY-NC", 0),
)

# Additional license names, and excerpts from the standard notices of common licenses.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", 0),
    Template("all-rights-reserved", "All rights reserved", 0),
    Template(
        "apache-2",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template("cc-by", "CC BY 4.0", 0),
    Template("cc-by", "Creative Commons Attribution 4.0", 0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 0),
    Template("cc-by-nd", "CC BY-ND", 0),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 0),
    Template("cc-by-sa", "CC BY-SA", 0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 0),
    Template("cc0", "CC0 1.0 Universal", 0),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License",
        0,
    ),
    Template("gpl-2", "GNU General Public License, version 2", 0),
    Template("gpl-3", "GNU General Public License, version 3", 0),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License", 0),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = DECLARATIONS + NOTICES
