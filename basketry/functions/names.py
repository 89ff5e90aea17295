"""Normalisation of codes and names as sent by the occurrence feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java regex \s: space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_region(col: Column) -> Column:
    """Territory code as written to the canonical form: trimmed and lower-cased."""
    return F.lower(strip_space(col))


def normalize_name(col: Column) -> Column:
    """Taxon name for comparison: trimmed, inner white-space runs collapsed, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(col), r"\s+", " "))
