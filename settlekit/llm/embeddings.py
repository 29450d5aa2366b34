"""Near-duplicate vectors: random-hyperplane hashing, exact cosines and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.groups import by_cell, connected_components, lowest_reachable, meeting_cells, whole_cells
from settlekit.llm.storage import settled
from settlekit.sources.tables import read_table

CELL_SIZE = 1024
SEED = 20231


def hash_shape(vectors: int, cosine: float, recall: float, per_bucket: int = 256) -> tuple[int, int]:
    """Bits per table and number of tables.

    The bits keep about ``per_bucket`` vectors in a bucket; the tables bring a pair whose similarity
    is exactly ``cosine`` together at least once with probability ``recall``, closer pairs more often.
    """
    bits = min(30, max(2, round(math.log2(max(vectors, 1) / per_bucket)) if vectors > per_bucket else 2))
    together = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** bits
    return bits, 1 if together >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def sign_codes(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Columns node and codes: for every table the number formed by the sides of ``bits`` hyperplanes."""
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in found:
            codes = np.zeros((batch.num_rows, tables), np.int32)
            rows = batch.column("embedding")
            widths = np.diff(rows.offsets.to_numpy())
            for width in np.unique(widths):
                if width not in planes:
                    planes[width] = np.random.default_rng([SEED, width]).standard_normal((width, tables * bits))
                chosen = np.flatnonzero(widths == width)
                values = rows.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                sides = (values.astype(np.float64) @ planes[width] >= 0).reshape(-1, tables, bits)
                codes[chosen] = sides @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.ListArray.from_arrays(
                    pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))],
                ["node", "codes"])

    return vectors.select("node", "embedding").mapInArrow(batches, "node long, codes array<int>")


def _links_in_cell(cell: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows linked by each row of one cell, and the lowest position each row reaches.

    A pair that met in an earlier table is left to that table, so it is counted once.
    """
    n = cell.num_rows
    parts, cross, table, copies = (cell.column(c).to_numpy() for c in ("part", "cross", "table", "copies"))
    codes = np.stack(cell.column("codes").to_numpy())
    vectors = cell.column("embedding").to_pylist()
    widths = np.array([len(v) for v in vectors])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        values = np.array([vectors[i] for i in at], np.float64)
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        for start in range(0, len(at), 256):
            a, b = np.nonzero(values[start:start + 256] @ values.T >= cosine)
            a += start
            a, b = at[a[a < b]], at[b[a < b]]
            met = (codes[a, :table[0]] == codes[b, :table[0]]).any(axis=1)
            new = ~met & (~cross[a] | (parts[a] != parts[b]))
            left.append(a[new])
            right.append(b[new])
    a, b = np.concatenate(left), np.concatenate(right)
    linked = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    return linked.astype(np.int64), lowest_reachable(a, b, n)


def close_links(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Per node and cell with links: rows linked there, and one node that connects it to the rest."""
    bits, tables = hash_shape(nodes.count(), cosine, recall)
    codes = settled(sign_codes(nodes, bits, tables))
    postings = codes.select("node", F.posexplode("codes").alias("table", "code")).withColumn(
        "bucket", F.xxhash64("table", "code"))
    cells = (
        meeting_cells(postings, "bucket", "node", CELL_SIZE).select("cell", "part", "cross", "table", "node")
        .join(codes, "node").join(nodes.select("node", "copies", "embedding"), "node")
    )

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(found):
            starts = np.flatnonzero(np.diff(table.column("cell").to_numpy(), prepend=np.nan))
            for start, end in zip(starts, [*starts[1:], table.num_rows]):
                cell = table.slice(start, end - start)
                linked, lowest = _links_in_cell(cell, cosine)
                names, some = cell.column("node").to_numpy(), np.flatnonzero(linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[some]), pa.array(linked[some]), pa.array(names[lowest[some]])],
                    ["node", "n_links", "near"])

    return by_cell(cells).mapInArrow(batches, "node long, n_links long, near long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995) -> DataFrame:
    """Links and groups among ``vectors`` (vec_id, embedding) with a cosine of at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (it is that smallest one). Every
    link is verified in double precision; ``recall`` is the chance to find a pair right at the
    threshold. Equal vectors are merged first, so copies cost one row however many there are.

    Vectors that are null, zero or hold null or non-finite parts have no links and stay as their own
    group. Vectors of different length never link. Repeated rows count as linked copies. A row
    without vec_id takes part but is never the kept one. Other columns are ignored.
    """
    sound = (
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())
        & F.forall("embedding", lambda x: (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "embedding").withColumn(
        "node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("embedding")))
    nodes = settled(rows.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest_id")))
    found = settled(close_links(nodes, cosine, recall))
    linked = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = nodes.select("node", "copies", "lowest_id").join(linked, "node", "left").join(
        connected_components(found, "node", "near"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    facts = members.join(groups, "component").select(
        "node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-copy groups of all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
