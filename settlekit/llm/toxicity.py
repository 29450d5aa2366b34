"""Toxicity by compression distance: words that a dictionary of toxic text shortens more than one of ordinary text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.language import held_out
from settlekit.sources.tables import read_table

WORD = re.compile(r"\w+")
# Longer runs of letters are looked at in windows of this many characters that overlap by half.
LONGEST = 48
# Letters are spelled with four unlike bytes, as a frame's fixed cost would hide whether a short word is known.
SPELLING = np.uint32(0x9E3779B1)
REMEMBERED_WORDS = 150_000
TOXIC_WEIGHT = 3
# For every word of an ordinary document that passes a threshold, so many of toxic documents have to pass it.
PURITY = 50
WORDS_AT_ONCE = 20_000
# A document's excess, the most by which a word passes its threshold, is told apart within this range.
EXCESS = 16


class ToxicityModel(NamedTuple):
    toxic: bytes  # dictionary trained on toxic text
    ordinary: bytes
    thresholds: np.ndarray  # by length of the word: bytes saved from which it counts as toxic
    chances: np.ndarray  # share of toxic documents by excess, from -EXCESS to EXCESS


def windows(text: str) -> set[str]:
    """The distinct words of a text in lower case."""
    words = set(WORD.findall(text.lower()))
    for word in [w for w in words if len(w) > LONGEST]:
        words.remove(word)
        words.update(word[i:i + LONGEST] for i in range(0, len(word), LONGEST // 2))
    return words


def spelled(words: list[str]) -> bytes:
    letters = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (letters * SPELLING).tobytes()


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Fewer bytes than two letters are no match, and frames carry nothing but the text.
    frugal = zstandard.ZstdCompressionParameters(
        compression_level=3, window_log=18, hash_log=15, chain_log=15, search_log=5, min_match=6, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False, write_dict_id=False, write_checksum=False)
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=frugal)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=frugal)


class SavedBytes:
    """Bytes that the toxic dictionary saves on a word, compared with the ordinary one.

    Toxic lengths weigh more, as words that are only partly known to both dictionaries need long frames.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = compressor(ordinary), compressor(toxic)

    def __call__(self, words: list[str]) -> np.ndarray:
        data, sizes = spelled(words), np.array([4 * len(w) + 8 for w in words], np.uint64)
        places = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1).tobytes()
        ordinary, toxic = (
            np.array([len(frame) for frame in c.multi_compress_to_buffer(zstandard.BufferWithSegments(data, places))])
            for c in self.compressors)
        return ordinary - TOXIC_WEIGHT * toxic


def without_near_copies(texts: list[str]) -> list[bool]:
    """Whether each text is unlike all before it, so that copied documents teach only once."""
    seen: set[int] = set()
    fresh = []
    for text in texts:
        words = text.split()
        runs = [zlib.crc32(" ".join(words[i:i + 5]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - 4))]
        keys = {min(runs), -max(runs)}
        fresh.append(not keys & seen)
        seen |= keys
    return fresh


def dictionary(samples: list[str], size: int, segment: int) -> bytes:
    """A dictionary of ``size`` bytes at most; too few samples to choose from are taken as they are."""
    texts = [spelled([s]) for s in samples]
    try:
        return zstandard.train_dictionary(size, texts, k=4 * segment, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


def typical_words(toxic: list[set[str]], ordinary: list[set[str]]) -> set[str]:
    """Words surely over four times as common among toxic texts as among ordinary ones."""
    often = {w: n for w, n in Counter(w for words in toxic for w in words).items() if n >= 4}
    elsewhere = Counter(w for words in ordinary for w in words & often.keys())
    lift = len(ordinary) / len(toxic)
    return {w for w, n in often.items() if (n - 2 * n ** 0.5 + 1) * lift > 4 * (elsewhere[w] + 1)}


def purest(gains: np.ndarray, weights: np.ndarray, usual: int) -> int:
    """The lowest threshold that words pass with a positive sum of weights, ``usual`` if there is none."""
    values, place = np.unique(gains, return_inverse=True)
    above = np.cumsum(np.bincount(place, weights, len(values))[::-1])[::-1]
    return int(values[above > 0][0]) if (above > 0).any() else usual


def train(texts: list[str], toxic: list[bool], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel | None:
    """Fit dictionaries on two thirds of the labelled texts and thresholds on the others.

    ``weights`` says for how many ordinary and toxic documents each one stands. None if the texts
    don't show what toxic text is.
    """
    fresh = without_near_copies(texts)
    rows = [(windows(t), x, t) for t, x, new in zip(texts, toxic, fresh) if new]
    teaching, trial = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    bad, good = ([words for words, x, _ in teaching if x == kind] for kind in (True, False))
    if not bad or not good or not any(not x for _, x, _ in trial):
        return None
    typical = typical_words(bad, good)
    if not typical:
        return None
    lessons = [" ".join(sorted(words & typical)) for words in bad if words & typical]
    pieces = [" ".join(WORD.findall(t[i:i + 400].lower())) for _, x, t in teaching if not x for i in range(0, min(len(t), 2000), 400)]
    toxic_text, ordinary_text = dictionary(lessons, 1 << 14, 24), dictionary(pieces[:6000], 1 << 17, 24)
    # Ordinary words that look most like toxic ones are added to the ordinary dictionary, so that it knows them as well.
    harmless = sorted(set().union(*good[:2000]) - typical)
    alike = np.argsort(-SavedBytes(toxic_text, ordinary_text)(harmless), kind="stable")[:2000] if harmless else []
    dictionaries = toxic_text, ordinary_text + spelled([harmless[i] for i in alike[::-1]])

    saved = SavedBytes(*dictionaries)
    gains = [(saved(list(words)), np.array([len(w) for w in words])) if words else (np.empty(0, int), np.empty(0, int)) for words, _, _ in trial]
    gain, length = (np.concatenate(column) for column in zip(*gains))
    weight = np.repeat([weights[x] if x else -weights[x] * PURITY for _, x, _ in trial], [len(g) for g, _ in gains])
    usual = int(gain[weight < 0].max(initial=-TOXIC_WEIGHT * 100)) + 1
    thresholds = np.array([purest(gain[length == n], weight[length == n], usual) for n in range(LONGEST + 1)])

    counts = np.zeros((2, 2 * EXCESS + 1))
    for (gain, length), (_, x, _) in zip(gains, trial):
        counts[int(x), excess_of(gain - thresholds[length])] += weights[int(x)]
    base = counts[1].sum() / counts.sum()
    chances = np.maximum.accumulate((counts[1] + base) / (counts.sum(0) + 1))
    passed = counts[:, EXCESS:].sum(1)
    chances[EXCESS:] = np.maximum(chances[EXCESS:], (passed[1] + base) / (passed.sum() + 1))
    return ToxicityModel(*dictionaries, thresholds, np.maximum.accumulate(chances))


def excess_of(passed_by: np.ndarray) -> int:
    return int(np.clip(passed_by.max(initial=-EXCESS), -EXCESS, EXCESS)) + EXCESS


class WordExcess:
    """Bytes by which words pass their thresholds; each different word is compressed once in a while."""

    def __init__(self, model: ToxicityModel):
        self.model, self.saved, self.known = model, SavedBytes(model.toxic, model.ordinary), {}

    def chances(self, texts: list[set[str]]) -> list[float]:
        """Each text's chance to be toxic, from its distinct words."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := [w for w in set().union(*texts) if w not in self.known]:
            passed_by = self.saved(new) - self.model.thresholds[[len(w) for w in new]]
            self.known.update(zip(new, np.clip(passed_by, -EXCESS, EXCESS).tolist()))
        highest = [max(map(self.known.__getitem__, words), default=-EXCESS) for words in texts]
        return self.model.chances[np.array(highest, int) + EXCESS].tolist()


def learn(docs: DataFrame, labels: DataFrame, rows_per_kind: int = 5000, most_chars: int = 20_000) -> ToxicityModel | None:
    """Learn from about ``rows_per_kind`` toxic and as many ordinary documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1). Documents longer than ``most_chars`` teach nothing, which
    bounds the driver's memory. None if one kind is missing.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", (F.col("toxic") == 1).alias("_toxic")).distinct()
    sizes = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return None
    shares = {kind: min(1.0, rows_per_kind / n) for kind, n in sizes.items()}
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.when(F.col("_toxic"), shares[True]).otherwise(shares[False]) * 1_000_000)
    # About two times rows_per_kind ids, so they are sent to the documents and not the other way round.
    sample = docs.select("doc_id", "text").where(F.length("text") <= most_chars).join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending")])
    return train(sample["text"].to_pylist(), sample["_toxic"].to_pylist(), (1 / shares[False], 1 / shares[True]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Columns doc_id and score (0 to 1, the chance to be toxic) of every document.

    Each word of the whole text is compressed with both dictionaries. The bytes that the toxic one
    saves are held against the threshold for the word's length, and the word that passes it by most, or
    comes nearest, decides the score. Texts without words, null ones too, get the lowest score, and so do
    all texts without a model. Repeated rows and rows without doc_id are scored like any other.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excess = WordExcess(shared.value)
        for batch in found:
            scores, waiting, held = [], [], 0
            for text in batch.column("text"):
                waiting.append(windows(text.as_py() or ""))
                held += len(waiting[-1])
                if held >= WORDS_AT_ONCE:
                    scores += excess.chances(waiting)
                    waiting, held = [], 0
            scores += excess.chances(waiting)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(docs.where(~held_out()), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
