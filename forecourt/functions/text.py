"""Text normalisation for till exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white
    space stay, as in the SQL ``TRIM`` the tills' database applies."""
    return F.trim(_col(c))


def clean_code(c: Column | str) -> Column:
    """Normalise a code-like text (fuel grade, category, payment method):
    strip U+0020 spaces, then upper-case with full Unicode case mapping.
    NULL stays NULL."""
    return F.upper(strip_spaces(c))
