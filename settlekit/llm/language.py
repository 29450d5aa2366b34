"""Language identification: word scores from letter triples, then the best path over the words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.tables import read_table

UNKNOWN = "und"
# First code point of each writing system's range; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "southeast_asian"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xA720, "latin"), (0xA800, "other"), (0xAC00, "hangul"), (0xD800, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB10, "other"), (0xFB50, "arabic"), (0xFE00, "other"),
    (0xFE70, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
TRIPLES = 1 << 16
# Characters scored together; bounds the memory of a task.
CHARS_AT_ONCE = 200_000


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # log-probability of each letter triple (rows) in each language (columns)
    writes: np.ndarray  # whether a language (columns) is written in a script (rows; 0 is no letter)


@lru_cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Script number of every code point (0 if it is no letter), and its lower-case form."""
    starts = np.array([s for s, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(n) + 1 for _, n in SCRIPTS], np.uint8)
    points = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    lower = np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in points), np.uint32, len(points))
    return np.where(letters, names[np.searchsorted(starts, points, "right") - 1], 0).astype(np.uint8), lower


class Words(NamedTuple):
    """The words (runs of letters) of several texts, in order."""

    document: np.ndarray  # text that each word is from
    start: np.ndarray  # first character within its text
    length: np.ndarray
    script: np.ndarray  # of its first letter
    triples: np.ndarray | None  # hashed letter triples of all words, one for each letter


def find_words(texts: list[str]) -> Words:
    scripts, lower = character_tables()
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    script = scripts[codes]
    letter = script > 0
    edge = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    document = np.searchsorted(first, start, "right") - 1
    at = np.flatnonzero(letter)
    small = np.where(letter, lower[codes], 0).astype(np.uint64)
    before = np.where(at > 0, small[at - 1], 0)
    mixed = (before * np.uint64(0x9E3779B1) + small[at] * np.uint64(0x85EBCA77) + small[at + 1] * np.uint64(0xC2B2AE3D))
    mixed ^= mixed >> np.uint64(15)
    return Words(document, start - first[document], end - start, script[start].astype(np.int64), (mixed % np.uint64(TRIPLES)).astype(np.int64))


def learn(labelled: DataFrame, rows_per_language: int = 4000) -> LanguageModel:
    """Learn letter triples and scripts of each language from ``labelled`` (doc_id, text, lang).

    About ``rows_per_language`` documents of each language are used, chosen by a hash of doc_id.
    Counting is spread over the cluster; the driver receives at most one count for each language
    and triple.
    """
    sizes = {r.lang: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((TRIPLES, 0), np.float32), np.zeros((len(SCRIPT_NAMES) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counts(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), TRIPLES + len(SCRIPT_NAMES) + 1), np.int64)
        for batch in found:
            langs = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in portions(texts):
                words = find_words([texts[i] for i in part])
                lang = langs[part][words.document]
                np.add.at(total, (np.repeat(lang, words.length), words.triples), 1)
                np.add.at(total, (lang, TRIPLES + words.script), 1)
        lang, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (lang, feature, total[lang, feature])], ["lang", "feature", "n"])

    summed = chosen.select("text", "lang").mapInArrow(counts, "lang long, feature long, n long").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toArrow()
    total = np.zeros((TRIPLES + len(SCRIPT_NAMES) + 1, len(languages)))
    total[summed["feature"].to_numpy(), summed["lang"].to_numpy()] = summed["n"].to_numpy()
    triples, scripts = total[:TRIPLES] + 0.1, total[TRIPLES:]
    return LanguageModel(languages, np.log(triples / triples.sum(0)).astype(np.float32), scripts >= 0.01 * np.maximum(1, scripts.sum(0)))


def portions(texts: list[str]) -> Iterator[np.ndarray]:
    """Positions of texts to treat together, texts of like length first to last."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    chunk = (np.cumsum(sizes[order]) - sizes[order]) // CHARS_AT_ONCE
    yield from (p for p in np.split(order, np.flatnonzero(np.diff(chunk)) + 1) if len(p))


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """A long text in stretches that start after white space where possible, with each one's place."""
    start = 0
    while start < len(text):
        end = start + CHARS_AT_ONCE
        if end < len(text):
            end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1 or end
        yield start, text[start:end]
        start = end


def scored_words(texts: list[str], weights: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some texts, or of a long one, and the sum of their triples' weights in each language."""
    found = []
    for place, part in stretches(texts[0]) if len(texts) == 1 else [(0, texts)]:
        words = find_words([part] if len(texts) == 1 else part)
        scores = np.add.reduceat(weights[words.triples], np.cumsum(words.length) - words.length) if len(words.start) else weights[:0]
        found.append((*words._replace(start=words.start + place)[:4], scores))
    if not found:
        return find_words([]), weights[:0]
    *fields, scores = map(np.concatenate, zip(*found))
    return Words(*fields, None), scores


def best_path(scores: np.ndarray, document: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the best path through its text; each change costs ``penalty``.

    Texts are walked in step, one word of each at a time.
    """
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    first = np.flatnonzero(np.diff(document, prepend=-1))
    sizes = np.diff(first, append=len(scores))
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts that have a word number t
    came_from = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    value = scores[first]
    for t in range(1, sizes[0]):
        at = first[:going[t]] + t
        now = value[:going[t]]
        best = now.argmax(1)
        change = now[np.arange(len(now)), best] - penalty
        came_from[at] = np.where(now >= change[:, None], own, best[:, None])
        value[:going[t]] = np.maximum(now, change[:, None]) + scores[at]
    label = value.argmax(1)
    for t in range(sizes[0] - 1, -1, -1):
        at = first[:going[t]] + t
        labels[at] = label[:going[t]]
        label[:going[t]] = came_from[at, label[:going[t]]]
    return labels


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> tuple[list, list, list]:
    """For every text its main language, that language's share of the letters, and the spans."""
    main, share = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    spans: list[list] = [[] for _ in texts]
    for part in portions(texts) if model.languages else ():
        words, scores = scored_words([texts[i] for i in part], model.weights)
        if not len(words.start):
            continue
        possible = model.writes[words.script]
        possible |= ~possible.any(axis=1, keepdims=True)
        labels = best_path(np.where(possible, scores, scores - np.float32(1e6)), words.document, penalty)
        letters = np.zeros((len(part), len(model.languages)))
        np.add.at(letters, (words.document, labels), words.length)
        some = np.flatnonzero(letters.sum(1))
        main[part[some]] = np.array(model.languages, object)[letters[some].argmax(1)]
        share[part[some]] = letters[some].max(1) / letters[some].sum(1)
        starts = np.flatnonzero((np.diff(words.document, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        ends = np.append(starts[1:], len(labels)) - 1
        for a, b in zip(starts, ends):
            spans[part[words.document[a]]].append(
                {"start": int(words.start[a]), "end": int(words.start[b] + words.length[b]), "lang": model.languages[labels[a]]})
    return list(main), list(share), spans


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add lang_pred, score and spans to ``docs``, which has a text; columns of these names are replaced.

    A word's writing system leaves only the languages written in it (all, if none is). Each word
    is scored by its letter triples, and the best path over a text's words, where changing the
    language costs ``penalty``, labels its spans (start, end, lang; in characters). lang_pred is the
    language with most letters and score its share of them. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 65,536 numbers per language
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "spans")]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            langs, scores, spans = label_texts(texts, shared.value, penalty)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, SPANS)],
                [*kept, "lang_pred", "score", "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept).mapInArrow(
        batches, f"{fields}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of doc_id, is never learned from; nor are rows without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out()))
    return identify(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_identified(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Drop documents without letters and those where no language has ``least_share`` of the letters.

    ``docs`` has doc_id, text and lang, the label that is learned from where it is not null; all its rows
    stay if no document has one. Columns are those of ``docs``, whatever their names.
    """
    model = learn(docs.where(~held_out()))
    if not model.languages:
        return docs
    found = identify(docs.select("text", F.struct("*").alias("row")), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share)).select("row.*")
