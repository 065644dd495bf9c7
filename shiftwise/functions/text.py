"""Text normalisation and the test for values that only look filled."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder spellings that stand for a missing value; compared after
# removing outer spaces and upper-casing.
PLACEHOLDER_TOKENS = ("N/A", "NA", "UNKNOWN", "NULL", "-")


def normalised_text(c: Column) -> Column:
    """Outer spaces removed, then upper-cased (Unicode); null stays null."""
    return F.upper(F.trim(c))


def blank_looking(c: Column, tokens: Iterable[str] = PLACEHOLDER_TOKENS) -> Column:
    """True when the value is null, empty after trimming spaces, or a placeholder.

    Never null itself, so it can be summed or used to split rows.
    """
    return c.isNull() | normalised_text(c).isin(["", *tokens])


def wildcard_regex(pattern: str) -> str:
    """A LIKE pattern as a regular expression that ignores case.

    ``%`` is any text, ``_`` one stored character, and a backslash makes the
    next character literal. Upper case writes a sharp s as SS, so both
    spellings find both.
    """
    parts = re.findall(r"\\.|ss|.", pattern.upper().lower(), re.DOTALL)
    wild = {"%": ".*", "_": ".", "ss": "(?:ss|\u00df)"}
    return r"(?ius)\A" + "".join(wild.get(p) or re.escape(p[-1]) for p in parts) + r"\z"
