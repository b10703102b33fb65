"""Reshaping between long and wide tables, and ordered report slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_wider(df: DataFrame, keys: Sequence[str], names_from: str, values: Sequence[str], agg: Column,
                fill=None) -> DataFrame:
    """Long to wide: one column per listed value of ``names_from``, holding ``agg`` over that value's rows.

    The values are listed, so Spark needs no extra pass to find them and the
    output schema is fixed; absent combinations get ``fill``.
    """
    wide = df.groupBy(*keys).pivot(names_from, list(values)).agg(agg)
    return wide.fillna(fill, subset=list(values)) if fill is not None else wide


def ordered_slice(df: DataFrame, where: Column, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Rows matching ``where`` with an explicit 1-based position in ``order``.

    Meant for summary tables (a few rows per block and level); a patient-level
    table needs ``sequences.global_positions`` instead.
    """
    return df.where(where).withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
