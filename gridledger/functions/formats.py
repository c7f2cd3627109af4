"""Output-format lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_list(c="output_formats") -> Column:
    """Split dot-separated formats on the literal dot, keeping order, repeats and empty items."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, "[.]", -1)
