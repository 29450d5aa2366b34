"""Groups of related rows: comparing within buckets of any size, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.storage import settled


def meeting_cells(postings: DataFrame, bucket: str, member: str, size: int) -> DataFrame:
    """Lay the members of every bucket out in cells of about ``2 * size`` rows at most.

    Buckets with one member are dropped. A bucket of up to ``size`` members is one cell. A larger
    one is dealt into parts by a hash of ``member``, and each pair of parts gets a cell, so any two
    members meet and no task ever holds a whole bucket. Adds ``cell`` and ``part``; ``cross`` says
    that the cell holds two parts and only pairs of different parts are to be compared there.
    """
    counts = postings.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / size)
    dealt = (
        postings.join(counts, bucket)
        .withColumn("part", F.pmod(F.xxhash64(F.col(member)), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    )
    low, high = F.least("part", "_other"), F.greatest("part", "_other")
    return dealt.withColumns({
        "cell": F.when(F.col("_n") <= size, F.col(bucket)).otherwise(F.xxhash64(bucket, low, high)),
        "cross": low != high,
    }).drop("_n", "_other")


def by_cell(cells: DataFrame, *order: str) -> DataFrame:
    """The rows of each cell together, by ``order`` if given, for ``whole_cells``."""
    return cells.repartition("cell").sortWithinPartitions("cell", *order)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that every table holds complete cells."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy(zero_copy_only=False)
        if cells[-1] != last:
            cut = int(np.searchsorted(cells, cells[-1], "left"))
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, last, batch = [], cells[-1], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def lowest_reachable(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For positions 0 to n-1 linked pairwise: the lowest position that each one can reach."""
    low = np.arange(n)
    while True:
        both = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, left, both)
        np.minimum.at(new, right, both)
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns node and component: the lowest node reachable over the links.

    Nodes that are themselves the lowest of their component are left out, as are nodes without
    links. Each round first points a node's higher neighbours, then its lower ones, to the lowest
    node it knows, so path lengths shrink quickly and rows never outnumber the links. Rounds are
    kept in the checkpoint folder, and only a count and a sum of hashes reach the driver.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()

    edges = settled(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("component"))
        .where("node <> component").distinct()
    )
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("component", "node")).toDF("node", "component")
        lowest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("low"))
        edges = (
            edges.join(lowest.withColumnRenamed("node", "component"), "component")
            .select("node", F.col("low").alias("component")).distinct()
        )
        lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
        lower = edges.join(lowest, "node").where("component <> low").select("component", "low")
        edges = settled(lowest.union(lower).toDF("node", "component").distinct())
        before, now = now, state(edges)
    return edges
