"""Small helpers for rows of computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settled(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once.

    A later filter on a computed column is otherwise moved below it and repeats
    its whole definition, inside array functions once for every element."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
