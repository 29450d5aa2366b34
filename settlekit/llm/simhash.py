"""Near-duplicate documents by SimHash: close fingerprints found with an index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.groups import by_cell, connected_components, lowest_reachable, meeting_cells, whole_cells
from settlekit.llm.storage import settled
from settlekit.sources.tables import read_table

MAX_BITS = 3
# Fingerprints that differ in at most three bits agree in at least five of their eight bytes.
SHARED_BYTES = 8 - MAX_BITS
# The 14 sets of four byte positions whose numbers cancel out under exclusive or. Any three of the
# eight positions are missed by one of the sets, so two close fingerprints agree on a whole set.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
CELL_SIZE = 1024
HASHES_AT_ONCE = 500_000
PAIRS_AT_ONCE = 200_000
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words, or of all words if there are fewer."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes the number whose bits are those set in over half of them."""
    sizes = np.array([len(h) for h in hashes])
    prints = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return prints
    values, sizes = np.concatenate(hashes), sizes[full]
    # Each byte of a 64-bit number counts one bit position, so at most 255 hashes are added at once.
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + within * 255
    for bit in range(8):
        sums = np.add.reduceat(values >> np.uint64(bit) & LANES, starts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run)
        common = (2 * ones > sizes[:, None]).astype(np.uint8)
        prints[full] |= np.ascontiguousarray(common).view(np.uint64).ravel() << np.uint64(bit)
    return prints


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns doc_id, text_hash and fingerprint (as a signed number) of every document.

    A null text counts as empty; a text without words has fingerprint 0.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            prints, waiting, held = [], [], 0
            for text in batch.column("text"):
                waiting.append(shingle_hashes(text.as_py() or b"", shingle_words))
                held += len(waiting[-1])
                if held >= HASHES_AT_ONCE:
                    prints.append(majority_bits(waiting))
                    waiting, held = [], 0
            prints.append(majority_bits(waiting))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.concatenate(prints).view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        batches, "doc_id long, text_hash long, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Whether fingerprints differ in at most ``max_bits`` bits, pair by pair.

    The positional bytes that a pair shares are tallied first; only pairs with enough are verified.
    """
    differing = np.ascontiguousarray(left ^ right)
    close = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - max_bits
    close[close] = np.bitwise_count(differing[close].view(np.uint64)) <= max_bits  # of signed numbers it would drop the sign
    return close


def linked_in_cells(cells: np.ndarray, parts: np.ndarray, cross: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For every row the lowest row of its cell that it reaches over close pairs; ``cells`` is sorted.

    Rows are compared with the ones 1, 2, 3, ... places below, all cells in step. Pairs found are merged
    into the rows reached so far before they pile up, so memory doesn't grow with their number.
    """
    n = len(cells)
    lowest, at = np.arange(n), np.arange(n)
    waiting, held = [(lowest, lowest)], 0
    for gap in range(1, n):
        at = at[at < n - gap]
        at = at[cells[at] == cells[at + gap]]
        if not len(at):
            break
        meets = at[~cross[at] | (parts[at] != parts[at + gap])]
        meets = meets[close_pairs(prints[meets], prints[meets + gap])]
        waiting.append((meets, meets + gap))
        held += len(meets)
        if held > PAIRS_AT_ONCE:
            lowest = lowest_reachable(*map(np.concatenate, zip(*waiting)), n)
            waiting, held = [(np.arange(n), lowest)], 0
    return lowest_reachable(*map(np.concatenate, zip(*waiting)), n)


def close_links(prints: DataFrame) -> DataFrame:
    """Links between different fingerprints, enough to connect all that are within three bits.

    ``prints`` has one row per fingerprint. Every fingerprint is posted under the bytes it holds at
    each position set. Within a posting list the positional bytes a pair shares are tallied, pairs
    below the least possible number are dropped, and the rest are verified bit by bit. A cell
    returns one link per member at most, however many pairs are close.
    """
    masks = [sum(0xFF << 8 * p for p in s) for s in POSITION_SETS]
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).astype(np.int64)))))
        for i, m in enumerate(masks)))
    postings = prints.select("fingerprint", F.explode(keys).alias("bytes_held"))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(found):
            cells, parts, cross, values = (
                table.column(c).to_numpy() for c in ("cell", "part", "cross", "fingerprint"))
            lowest = linked_in_cells(cells, parts, cross, values)
            linked = np.flatnonzero(lowest != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[linked]), pa.array(values[lowest[linked]])], ["fingerprint", "near"])

    cells = meeting_cells(postings, "bytes_held", "fingerprint", CELL_SIZE).select("cell", "part", "cross", "fingerprint")
    return by_cell(cells).mapInArrow(batches, "fingerprint long, near long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to.

    ``docs`` has doc_id and text; other columns are ignored. The fingerprint covers all runs of
    ``shingle_words`` words of the whole text. Documents whose fingerprints differ in at most three
    bits are linked, and a group is all that links reach. Returns doc_id, text_hash, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id of the group.

    Equal fingerprints are merged before any comparison, so thousands of copies cost one row.
    Texts that are null, empty or blank share fingerprint 0. Repeated rows stay and share a group.
    Rows without doc_id belong to their group too; component_id is null if no member has a doc_id.
    """
    rows = settled(fingerprints(docs, shingle_words))
    prints = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id")))
    linked = connected_components(close_links(prints), "fingerprint", "near").withColumnRenamed("node", "fingerprint")
    members = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = members.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    group_of = members.join(groups, "component").select("fingerprint", "component", "component_id")
    return rows.join(group_of, "fingerprint").select(
        "doc_id", "text_hash", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        F.col("component").alias("group_key"))


def one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest doc_id.

    A group whose rows all lack a doc_id keeps the row with the smallest text hash, and of rows that
    are repeated in full one stays. Columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("group_key").agg(first).select("first.doc_id", "first.text_hash")
    copies = groups.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = settled(kept.alias("k").join(copies.alias("c"), _same_row("k", "c")).select("k.*", "copies"))

    def stays(rows: DataFrame) -> DataFrame:
        same = F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.xxhash64("d.text") == F.col("k.text_hash"))
        return docs.alias("d").join(rows.alias("k"), same, "left_semi")

    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return stays(kept)
    return stays(kept.where("copies = 1")).union(stays(repeated).dropDuplicates(["doc_id", "text"]))


def _same_row(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_hash") == F.col(f"{right}.text_hash"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")
