"""Release of two-way count tables with totals, so that masked small counts can't be worked out from the rest.

Counts below a limit are released as small only. A reader could still derive one, as inner counts add up to their totals,
so further counts are hidden until every small one could have another value, and no more of them than needed.

The table is seen as a circulation between its rows and columns: inner counts flow from row to column, totals back. Tables
that fit a reader's knowledge then differ from the true one by closed loops of patients, so a small count is safe if a loop
of one patient can pass through it without leaving the range that the reader knows for any count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.summary import SMALL_CELL_LIMIT, SMALL_CELL_VALUE

TOTAL = "Total"
Cell = tuple[str, str]


def _moves(cell: Cell, n: int, hidden: bool, limit: int) -> list[tuple[tuple, tuple]]:
    """Steps from one side of the table to the other by which a reader could think the count one higher or lower."""
    row, column = ("row", cell[0]), ("column", cell[1])
    higher = (row, column) if (cell[0] == TOTAL) == (cell[1] == TOTAL) else (column, row)
    small = n < limit
    return [*([higher] if hidden or small and n < limit - 1 else []),
            *([higher[::-1]] if hidden and n > limit or small and n > 1 else [])]


def unsafe_counts(counts: Mapping[Cell, int], hidden: Iterable[Cell], limit: int = SMALL_CELL_LIMIT) -> set[Cell]:
    """Small counts with one possible value only, for a reader of all counts but the small and ``hidden`` ones."""
    hidden = set(hidden)
    moves = {cell: _moves(cell, n, cell in hidden, limit) for cell, n in counts.items()}

    def loops(cell: Cell) -> bool:
        for start, end in moves[cell]:
            seen, waiting = {end}, [end]
            while waiting:
                at = waiting.pop()
                for other, steps in moves.items():
                    for a, b in steps if other != cell else []:
                        if a == at and b not in seen:
                            seen.add(b)
                            waiting.append(b)
            if start in seen:
                return True
        return False

    return {cell for cell, n in counts.items() if n < limit and not loops(cell)}


def counts_to_hide(counts: Mapping[Cell, int], limit: int = SMALL_CELL_LIMIT) -> set[Cell]:
    """Larger counts to hide; showing any one of them would give away one more small count.

    ``counts`` has the positive counts by row and column, totals under ``TOTAL``. All larger counts are hidden at first,
    and then shown one by one, totals and great counts first, unless that gives a small count away.
    """
    hidden = {cell for cell, n in counts.items() if n >= limit}
    lost = unsafe_counts(counts, hidden, limit)  # nothing can protect these
    for cell in sorted(hidden, key=lambda c: (-(TOTAL in c), -counts[c], c)):
        if unsafe_counts(counts, hidden - {cell}, limit) == lost:
            hidden.remove(cell)
    return hidden


def protected_counts(rows: DataFrame, row: str, column: str, by: Sequence[str] = (), limit: int = SMALL_CELL_LIMIT,
                     small_value: int = SMALL_CELL_VALUE) -> DataFrame:
    """Release tables of the rows' numbers by ``row`` and ``column`` with totals, one table for each group of ``by``.

    ``is_small`` marks counts below ``limit``, given as ``small_value``; ``n_patients`` is null where a count is hidden.
    Spark counts the rows; a task then handles one table, whose size is the number of its labels, not of patients. Labels
    must not be null or 'Total'.
    """
    totals = F.explode(F.array(*[F.struct(r.alias("r"), c.alias("c")) for r in (F.col(row), F.lit(TOTAL)) for c in (F.col(column), F.lit(TOTAL))]))
    counts = rows.groupBy(*by, row, column).agg(F.count(F.lit(1)).alias("n")).select(*by, totals.alias("_cell"), "n").groupBy(
        *by, F.col("_cell.r").alias(row), F.col("_cell.c").alias(column)).agg(F.sum("n").alias("n_patients"))

    def protect(table: pd.DataFrame) -> pd.DataFrame:
        cells = list(zip(table[row], table[column]))
        hidden = counts_to_hide(dict(zip(cells, table["n_patients"])), limit)
        small = table["n_patients"] < limit
        shown = table["n_patients"].astype("Int64").mask(small, small_value).mask([cell in hidden for cell in cells])
        return table.assign(is_small=small, n_patients=shown)

    schema = T.StructType([*counts.drop("n_patients").schema, *T.StructType.fromDDL("is_small boolean, n_patients bigint")])
    return counts.groupBy(*by).applyInPandas(lambda table: protect(table)[schema.names], schema)
