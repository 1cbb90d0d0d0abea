"""Templates for detecting common license statements."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license statement and the label assigned to documents that match it.

    Related licenses differ by only a word or two, which a similarity threshold cannot distinguish.
    A block is therefore labeled only if it contains every word in ``needs`` and none in ``unless``.
    If ``phrase`` is true, the wording must match as an exact word sequence.
    """

    label: str
    wording: str
    needs: str = ""
    unless: str = ""
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

# Standard notices and opening sentences recommended by each license, sorted by label.
NOTICES = (
    Template(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "redistribution binary",
    ),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4", "nc nd sa"),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "commons attribution 4",
        "noncommercial noderivatives sharealike",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "commons noncommercial",
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd", "nc"),
    Template(
        "cc-by-nd",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "commons noderivatives",
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa", "nc nd"),
    Template(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "commons sharealike",
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0"),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        "gnu 2",
        "affero lesser",
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        "gnu 3",
        "affero lesser",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "permission fee",
    ),
    Template(
        "lgpl", "under the terms of the GNU Lesser General Public License", "lesser"
    ),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "permission charge",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla 2",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)

TEMPLATES = PHRASES + NOTICES
