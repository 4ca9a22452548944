"""Canonicalisation of licence text, keeping only what the SPDX matching guidelines treat as substantive."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the stems of equivalent spellings to their canonical spelling.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The dates in the titles of the GNU licences.
_GNU_DATES = (
    "february 1989",
    "june 1991",
    "february 1999",
    "november 2002",
    "june 2007",
    "november 2008",
)
# (before, after) phrases that delimit variable text, such as the copyright holder or the licence steward's address.
VARIABLE_PARTS = (
    ("neither the name", "may be used to endorse"),
    ("this software is provided by", "as is and any express"),
    ("in no event shall", "be liable for any"),
    ("third party archives", "licensed under the apache"),
    *((date, "everyone is permitted") for date in _GNU_DATES),
    ("idea of what it does", "is free software you can redistribute"),
    ("if not write to", "also add information"),
    ("in an interactive mode", "comes with absolutely"),
    ("just after the title page", "permission is granted"),
)

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n\r©(]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:copyright\h*+(?:©|\(c\)|[0-9<\[{{])|\(c\)\h*+[0-9]{{4}}|©).*?"
    rf"(?:$(?:\s*+{_LINE_PREFIX_PATTERN}all rights reserved)?|(?=\b(?:licensed|released|permission|everyone)\b))"
)
# Match list markers anywhere in a line: rewrapping moves them, and can make cross-references look like markers.
_LIST_MARKER_PATTERN = r"(?:\A|[\s*#/])\(?(?:[0-9]{1,2}|[a-h]|i{1,3})[.)](?!\S)(?<!version[^\p{L}\p{N}]{1,80}[0-9][.)])"


def canonicalise_lines(text: Column | str) -> Column:
    """Lowercase the text, normalise its spelling, and keep only letters, digits and newlines.

    Also removes list markers, ``VARIABLE_PARTS`` that lie within a single paragraph, and copyright lines of
    any length along with their "All rights reserved".
    """
    text = F.lower(text)
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    for pattern in (_COPYRIGHT_LINE_PATTERN, _LIST_MARKER_PATTERN, r"[^\p{L}\p{N}\n]+"):
        text = F.regexp_replace(text, pattern, "")
    # Bind the text to a lambda argument so Spark evaluates it once instead of at each use.
    return F.transform(F.array(text), _strip_variable_parts)[0]


def _strip_variable_parts(lines: Column) -> Column:
    stripped = F.regexp_replace(lines, r"copyright(\n?)owner", "copyright$1holder")
    for phrases in VARIABLE_PARTS:
        before, after = (phrase.replace(" ", r"\n?") for phrase in phrases)
        stripped = F.regexp_replace(
            stripped,
            rf"(?s)({before})\n*+(?:(?!{before}|\n\n).)*?\n*+(?={after})",
            "$1\n",
        )
    # Prefilter: every replacement requires one of these keywords, and substring checks are far cheaper than regexes.
    keywords = {"owner", *(max(after.split(), key=len) for _, after in VARIABLE_PARTS)}
    return F.when(
        reduce(or_, map(lines.contains, sorted(keywords))), stripped
    ).otherwise(lines)
