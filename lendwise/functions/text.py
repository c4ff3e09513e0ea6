"""String expressions shared by the jobs (all JVM-side Column expressions)."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, functions as F


def strip(col: Column | str) -> Column:
    """Trim outer white space of every kind (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)^\s+|\s+$", "")


def norm_key(col: Column | str) -> Column:
    """Grouping key of a free-text label: outer white space trimmed, lower-cased."""
    return F.lower(strip(col))


def _unaccented() -> tuple[str, str]:
    """Letters that decompose into one letter and combining marks, then the marks; and the bare letters."""
    letters, bare, marks = [], [], []
    for ch in map(chr, range(128, sys.maxunicode + 1)):
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if not base:
            marks.append(ch)
        elif len(base) == 1 and base != ch:
            letters.append(ch)
            bare.append(base)
    return "".join(letters + marks), "".join(bare)


_ACCENTED, _BARE = _unaccented()


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive form: decomposed, combining marks dropped, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, _ACCENTED, _BARE))


def literal_contains(haystack: Column, needle: Column) -> Column:
    """Literal substring test (``%`` and ``_`` are ordinary characters)."""
    return F.instr(haystack, needle) > 0
