"""Symbol text handling.

Symbols are compared exactly everywhere (case and blanks distinguish them);
``clean_symbol`` is only used to report and match variants.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def clean_symbol(symbol: Column) -> Column:
    """Leading and trailing spaces removed, letters upper-cased."""
    return F.upper(F.trim(symbol))
