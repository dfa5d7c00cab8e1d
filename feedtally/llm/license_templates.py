"""License notice templates for the license scan, in their published wording."""

import re
from typing import NamedTuple

from feedtally.llm.columns import WORD_PATTERN


class Template(NamedTuple):
    """A license notice and the label assigned to its matches.

    Key phrases are enclosed in braces and must match word for word; the other words may vary. ``confidence`` is
    the score of a perfect match.
    """

    name: str
    label: str
    notice: str
    confidence: float = 1.0

    @property
    def words(self) -> list[str]:
        """The notice, tokenized the same way as scanned documents."""
        return _tokenize(self.notice)

    @property
    def key_phrases(self) -> dict[int, list[str]]:
        """The words of each key phrase, keyed by the phrase's word offset in the notice."""
        matches = re.finditer(r"\{([^}]*)\}", self.notice)
        return {
            len(_tokenize(self.notice[: match.start()])): _tokenize(match[1])
            for match in matches
        }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Bare license names get lower confidence because a document may only be mentioning the license.
MENTIONS = (
    Template("mit name", "mit", "{MIT License}", 0.5),
    Template("apache name", "apache", "{Apache License}", 0.5),
    Template("gpl name", "gpl", "{General Public License}", 0.5),
)

# License grants and headers, with labels based on their SPDX identifiers.
NOTICES = (
    Template("mit notice", "mit", "{under the MIT License}"),
    Template(
        "mit grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template(
        "apache notice",
        "apache-2.0",
        "Licensed under the {Apache License, Version 2.0}",
    ),
    Template("apache link", "apache-2.0", "www.{apache.org/licenses/LICENSE-2.0}"),
    Template(
        "gpl 2 notice", "gpl-2.0", "under the {GNU General Public License}, {version 2}"
    ),
    Template(
        "gpl 3 notice", "gpl-3.0", "under the {GNU General Public License}, {version 3}"
    ),
    Template("lgpl notice", "lgpl", "the {GNU Lesser General Public License}"),
    Template("agpl notice", "agpl", "the {GNU Affero General Public License}"),
    Template(
        "bsd grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "mpl notice",
        "mpl-2.0",
        "subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0 notice", "cc0", "{CC0 1.0} Universal"),
    Template("cc by notice", "cc-by", "under {CC BY 4.0}"),
    Template("cc by name", "cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc by-sa notice", "cc-by-sa", "under {CC BY-SA}"),
    Template("cc by-sa name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc by-nc notice", "cc-by-nc", "under {CC BY-NC}"),
    Template(
        "cc by-nc name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc by-nd notice", "cc-by-nd", "under {CC BY-ND}"),
    Template("rights reserved", "all-rights-reserved", "{All rights reserved}", 0.5),
)

TEMPLATES = MENTIONS + NOTICES
