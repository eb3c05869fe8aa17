"""Formatting of the published report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_COLUMNS = ["position", "date", "categoryId", "categoryName", "resourceId", "resourceName"]
REPORT_SEPARATOR = "|"
NULL_TEXT = "None"


def report_line(*cols: str) -> Column:
    """Values as text joined by ``|``: dates as YYYY-MM-DD, numbers in decimal
    and null as ``None``; nothing is quoted, escaped or trimmed.

    Each value is coalesced first because ``concat_ws`` skips nulls, which
    would shift the columns.
    """
    names = cols or tuple(REPORT_COLUMNS)
    return F.concat_ws(
        REPORT_SEPARATOR,
        *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in names],
    )


def report_file_name(run_date: Column) -> Column:
    """``YYYY-MM-DD.csv`` for the run date."""
    return F.concat(F.date_format(run_date, "yyyy-MM-dd"), F.lit(".csv"))
