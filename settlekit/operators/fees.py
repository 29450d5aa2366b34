"""Pairing transactions with their fees.

Two shapes occur in bank statements:

* the fee is the row immediately after the transaction (``next_row_value``). This is
  expressed as an equi-join on ``(file, position + 1)`` rather than a window over the whole
  file, so a single very large file is spread over many tasks instead of one;
* the fee row carries the same references as the transaction (``join_fee_rows``), a left
  equi-join in which null references match each other and duplicate fees multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def next_row_value(
    df: DataFrame,
    file_cols: list[str],
    pos_col: str,
    is_candidate: Column,
    value: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the row at ``pos_col + 1`` of the same file when that row
    satisfies ``is_candidate``, else null. Rows are judged before any filtering of ``df``.

    File columns are plain equi-join keys (a delivered row always names its file), so both
    sides hash-partition on (file, position) and no group of one file meets in a single task.
    """
    nxt = df.where(is_candidate).select(
        *[F.col(c).alias(f"__n_{c}") for c in file_cols],
        (F.col(pos_col) - 1).alias("__n_prev"),
        value.alias(out_col),
    )
    cond = [F.col(c) == F.col(f"__n_{c}") for c in file_cols] + [F.col(pos_col) == F.col("__n_prev")]
    joined = df.join(nxt, on=cond, how="left")
    return joined.drop(*[f"__n_{c}" for c in file_cols], "__n_prev")


def join_fee_rows(
    txns: DataFrame,
    fees: DataFrame,
    on: list[str],
    fee_cols: dict[str, Column],
) -> DataFrame:
    """Left-join every fee row with null-safe equal ``on`` columns to each transaction.

    ``fee_cols`` maps output names to expressions over ``fees``. A transaction without a
    fee keeps one row with nulls; two matching fees give two rows.
    """
    f = fees.select(*[F.col(c).alias(f"__f_{c}") for c in on], *[e.alias(n) for n, e in fee_cols.items()])
    cond = [F.col(c).eqNullSafe(F.col(f"__f_{c}")) for c in on]
    return txns.join(f, on=cond, how="left").drop(*[f"__f_{c}" for c in on])
