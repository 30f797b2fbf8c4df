"""Split comma lists into one row per element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_elements(list_col: Column) -> Column:
    """Array of the list's elements, trimmed of spaces, blanks removed."""
    parts = F.split(list_col, ",", -1)
    return F.filter(F.transform(parts, lambda e: F.trim(e)), lambda e: e != "")


def explode_list(df: DataFrame, list_col: str, out_col: str,
                 keep: Sequence[Column | str]) -> DataFrame:
    """One row per non-blank element of a comma list; repeats are kept.

    Rows whose list is blank give no rows.  The explode is a narrow
    ``Generate``: no shuffle.
    """
    return (
        df.where(F.trim(F.col(list_col)) != "")
        .select(*keep, F.explode(split_elements(F.col(list_col))).alias(out_col))
    )
