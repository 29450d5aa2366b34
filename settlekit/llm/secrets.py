"""Secrets in texts: rules are regular expressions, tried only where an index of trigrams allows a match."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.tables import read_table


class SecretRule(NamedTuple):
    """A kind of secret. A match counts if ``group`` has ``least`` characters; others are passed over."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    flags: int = re.ASCII


# A run of 24 or more hexadecimal digits is asked for in the pattern itself: such a run is always
# matched as a whole, so this finds the same spans as matching every run and measuring it.
RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               6, 2, re.ASCII | re.IGNORECASE),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 24),
    SecretRule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)
BASE_KINDS = ("assign", "access", "hex")

TRIGRAMS_AT_ONCE = 1 << 22


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Trigrams that any match must hold, in lower case: all of one of the returned sets.

    None if some match needs no trigram, so that the rule has to scan every text.
    """
    def closed(ways):
        return [(grams | {run[i:i + 3] for i in range(len(run) - 2)}, "") for grams, run in ways]

    def walk(parts, ways):
        for op, value in parts:
            name = str(op)
            if name == "LITERAL" and value < 128:
                ways = [(grams, run + chr(value).lower()) for grams, run in ways]
            elif name == "SUBPATTERN":
                ways = walk(value[3], ways)
            elif name == "BRANCH":
                ways = [way for branch in value[1] for way in walk(branch, ways)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
                ways = closed(walk(value[2], ways) if value[0] else ways)
            elif name != "AT":
                ways = closed(ways)
        return ways

    sets = {frozenset(grams) for grams, _ in closed(walk(regex_parser.parse(pattern), [(frozenset(), "")]))}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def _codes(text: np.ndarray) -> np.ndarray:
    """Every three neighbouring bytes as one number, with A-Z in lower case."""
    wide = (text + 32 * ((text >= 65) & (text <= 90)).astype(np.uint8)).astype(np.int32)
    return (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]


def posting_lists(texts: pa.Array, grams: set[str]) -> dict[str, np.ndarray]:
    """An inverted index of the texts' trigrams, in lower case: the ascending positions of the texts that hold each of ``grams``.

    All trigrams of all texts are looked at, some millions at a time; those that no rule asks for are not kept.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(content or b"", np.uint8)
    names = sorted(grams)
    codes = np.array([_codes(np.frombuffer(g.encode(), np.uint8))[0] for g in names], np.int32)
    asked = np.zeros(1 << 24, bool)
    asked[codes] = True
    found = [np.empty(0, np.int64)]
    for begin in range(int(starts[0]), int(starts[-1]) - 2, TRIGRAMS_AT_ONCE):
        seen = _codes(content[begin:min(begin + TRIGRAMS_AT_ONCE + 2, int(starts[-1]))])
        hits = np.flatnonzero(asked[seen])
        rows = np.searchsorted(starts, hits + begin, "right") - 1
        inside = hits + begin + 3 <= starts[rows + 1]
        found.append(np.unique(np.searchsorted(codes, seen[hits[inside]]) * len(texts) + rows[inside]))
    postings = np.unique(np.concatenate(found))
    ends = np.searchsorted(postings, np.arange(len(names) + 1) * len(texts))
    return {name: postings[ends[i]:ends[i + 1]] - i * len(texts) for i, name in enumerate(names)}


def candidates(texts: pa.Array, rules: tuple[SecretRule, ...]) -> Iterator[tuple[SecretRule, np.ndarray]]:
    """For each rule the positions of the texts that may match: posting lists intersected, then united."""
    queries = [trigram_query(r.pattern) for r in rules]
    postings = posting_lists(texts, {g for q in queries if q for grams in q for g in grams})
    for rule, query in zip(rules, queries):
        if query is None:
            yield rule, np.arange(len(texts))
        else:
            yield rule, reduce(np.union1d, [reduce(np.intersect1d, [postings[g] for g in grams]) for grams in query])


def secret_spans(texts: pa.Array, rules: tuple[SecretRule, ...]) -> list[list[tuple[int, int, int]]]:
    """Start, rule number and end of every secret, in characters, for each text."""
    texts = pc.fill_null(texts, "")
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, rows) in enumerate(candidates(texts, rules)):
        find = re.compile(rule.pattern, rule.flags).finditer
        for row, text in zip(rows, texts.take(pa.array(rows)).to_pylist()):
            spans[row].extend(
                (m.start(), number, m.end()) for m in find(text) if m.end(rule.group) - m.start(rule.group) >= rule.least)
    for found in spans:
        found.sort()
    return spans


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Columns doc_id and secrets (kind, start, end; by start, then in the rules' order) of every document.

    The matches of each rule are leftmost and don't overlap; those of different rules may. A null or
    empty text has none. Repeated rows and rows without doc_id are searched like any other.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in row]
                     for row in secret_spans(batch.column("text"), rules)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, mark: str = "<SECRET>", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``, and n_chars, if there, set anew.

    Overlapping secrets are replaced as one. All rows and columns stay, null texts too.
    """
    names = docs.columns

    def hidden(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            column = batch.column("text")
            texts = column.to_pylist()
            for row, spans in enumerate(secret_spans(column, rules)):
                if spans:
                    texts[row] = hidden(texts[row], spans)
            new = {"text": pa.array(texts, column.type)}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in names], names)

    cleaned = docs.mapInArrow(batches, docs.schema)
    if "n_chars" not in names:
        return cleaned
    size = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", size)


def spans_text(secrets: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a checksum of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(_of_kind(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"))
