"""Packing tokenised documents into training sequences of several context sizes."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heapify, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from settlekit.sources.tables import read_table

WINDOWS = (2048, 1024, 512)
END_OF_TEXT = 1
# Tokens packed together; bounds the memory of a task.
TOKENS_AT_ONCE = 1_000_000
STEP_TOKENS = 65_536
REMEMBERED_WORDS = 600_000
SPACE = re.compile(r"[ \n\t\r]+")


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers.

    If the tokenizer treats the words between white space independently, each different word is
    tokenised once and remembered; otherwise texts are tokenised whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = _ByteLetters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        whole, parts = self._encode(["It's A  test,\nthen\té1."]), self._encode(["It's", "A", "test,", "then", "é1."])
        self.by_word = whole[0] == b"".join(parts)
        # Latin words may pass the tokenizer's normalisation and splitting unchanged but for their case.
        samples = ["Thereof", "ÉtéñÜß"]
        self.plain = self.by_word and self._encode(samples) == [self._pieces(w.lower()) for w in samples]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _pieces(self, word: str) -> bytes:
        return b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word.translate(self.letters)))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; the comma or full stop after a word is a token of its own."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        known, older, ended, mixed = self.known, self.older, [], []
        for word in words:
            if word in known:
                continue
            if word in older:
                known[word] = older[word]
            elif word[-1] in ",." and word[:-1].isalpha():
                ended.append(word)
            else:
                mixed.append(word)
        mixed += {part for word in ended for part in (word[:-1], word[-1]) if part not in known}
        for word in mixed if self.plain else ():
            if word.isalpha() and max(word) < "\u0250" and len(lower := word.lower()) == len(word):
                known[word] = self._pieces(lower)
        mixed = [word for word in mixed if word not in known]
        known.update(zip(mixed, self._encode(mixed)))
        for word in ended:
            known[word] = known[word[:-1]] + known[word[-1]]

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode([text])[0]
        words = SPACE.split(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn({w for w in words if w})
            self.known[""] = b""
            return b"".join(map(self.known.__getitem__, words))


class _ByteLetters(dict):
    """For str.translate: every character as the letters that stand for its bytes in a byte-level vocabulary."""

    def __init__(self, splitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, code: int) -> str:
        self[code] = letters = "".join(piece for piece, _ in self.splitter.pre_tokenize_str(chr(code)))
        return letters


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def fill_windows(pieces: list[Piece], windows: tuple[int, ...] = WINDOWS) -> list[tuple[int, list[Piece]]]:
    """Pack pieces, none longer than the largest window, into windows; returns each window's size and pieces.

    A piece is routed to the smallest window size that holds it. Sizes are packed from the largest
    down. The gap of a window takes the longest piece that fits, from its own or a smaller size, again and
    again; what is left takes the start of the shortest remaining piece. So at most the last window
    has a gap, and few pieces are cut.
    """
    rest = sorted(pieces)
    packed = []
    while rest:
        first = rest.pop()
        size = min(w for w in windows if w >= first.length)
        window, gap = [first], size - first.length
        while gap and rest:
            at = bisect_left(rest, (gap + 1,)) - 1
            if at >= 0:
                window.append(rest.pop(at))
            else:
                cut = rest.pop(0)
                window.append(Piece(gap, cut.document, cut.start))
                insort(rest, Piece(cut.length - gap, cut.document, cut.start + gap))
            gap -= window[-1].length
        packed.append((size, window))
    return packed


def balanced_steps(costs: list[int], steps: int) -> list[int]:
    """Give each sequence to the training step with least work so far, largest first."""
    load = [(0, s) for s in range(steps)]
    heapify(load)
    chosen = [0] * len(costs)
    for i in sorted(range(len(costs)), key=lambda i: -costs[i]):
        work, step = load[0]
        chosen[i] = step
        heapreplace(load, (work + costs[i], step))
    return chosen


COLUMNS = {
    "doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long",
    "offset": "long", "window": "int", "step_id": "long",
}


def pack_documents(docs: DataFrame, tokenizer_json: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences; returns one row per piece.

    Documents are tokenised (null text: as an empty one) and end with token 1. Stretches as long as the
    largest window are sequences of their own; what remains is routed by length to one of the
    ``windows``, which are filled without gaps. Only the last sequences of a task may stay short;
    they are cut at powers of two, so just the final few tokens need padding.

    doc_id, start (the document's tokens before the piece), length, ids_crc32 (checksum of its ids as
    little-endian 32-bit numbers), doc_tokens; sequence_id, offset in the sequence, window (size to
    pad to) and step_id, which groups sequences of a like amount of attention work into training
    steps. Each task packs the documents it reads, so no text is moved. Repeated rows and
    rows without doc_id are packed like any other; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    def packed(held: list[tuple[int | None, bytes]], first: int, last: bool) -> tuple[pa.RecordBatch, int, list]:
        """Rows of the windows filled from ``held``, the number of sequences, and what is left over."""
        largest = windows[0]
        full, pieces = [], []
        for i, (_, ids, start, _) in enumerate(held):
            size = len(ids) // 4
            whole = size - size % largest
            full += [(largest, [Piece(largest, i, at)]) for at in range(0, whole, largest)]
            if size > whole:
                pieces.append(Piece(size - whole, i, whole))
        sequences = full + fill_windows(pieces, windows)
        left = []
        if sequences and sum(p.length for p in sequences[-1][1]) < sequences[-1][0]:
            _, short = sequences.pop()
            if last:
                sequences += cut_at_powers(short, windows)
            else:
                left = [(held[p.document][0], held[p.document][1][4 * p.start:4 * (p.start + p.length)],
                         held[p.document][2] + p.start, held[p.document][3]) for p in short]
        steps = balanced_steps([sum(p.length ** 2 for p in s) for _, s in sequences],
                               max(1, sum(w for w, _ in sequences) // STEP_TOKENS))
        rows = []
        for number, ((window, sequence), step) in enumerate(zip(sequences, steps)):
            offset = 0
            for length, i, at in sequence:
                doc_id, ids, start, total = held[i]
                crc = zlib.crc32(memoryview(ids)[4 * at:4 * (at + length)])
                rows.append((doc_id, start + at, length, crc, total, first + number, offset, window, first + step))
                offset += length
        types = [pa.int32() if t == "int" else pa.int64() for t in COLUMNS.values()]
        columns = zip(*rows) if rows else [[]] * len(types)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(COLUMNS))
        return batch, len(sequences), left

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = remembered(shared.value)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in found:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py() or "") + end
                held.append((doc_id, ids, 0, len(ids) // 4))
                size += len(ids) // 4
                if size >= TOKENS_AT_ONCE:
                    rows, n, held = packed(held, first, False)
                    first, size = first + n, sum(len(h[1]) // 4 for h in held)
                    yield rows
        yield packed(held, first, True)[0]

    return docs.select("doc_id", "text").mapInArrow(batches, ", ".join(f"{k} {v}" for k, v in COLUMNS.items()))


_TOKEN_IDS: dict[int, TokenIds] = {}


def remembered(tokenizer_json: str) -> TokenIds:
    """One tokenizer for all tasks of a worker, so that words stay known from task to task."""
    key = hash(tokenizer_json)
    if key not in _TOKEN_IDS:
        _TOKEN_IDS.clear()
        _TOKEN_IDS[key] = TokenIds(tokenizer_json)
    return _TOKEN_IDS[key]


def cut_at_powers(pieces: list[Piece], windows: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """Cut a short sequence into full ones of 1024, 512, ... tokens; fewer than 64 tokens are left to pad."""
    sequences, pieces = [], list(pieces)
    while pieces:
        total = sum(p.length for p in pieces)
        size = 1 << (total.bit_length() - 1)
        if size < 64:
            return [*sequences, (windows[0], pieces)]
        taken, room = [], size
        while room:
            p = pieces.pop(0)
            taken.append(Piece(min(room, p.length), p.document, p.start))
            if p.length > room:
                pieces.insert(0, Piece(p.length - room, p.document, p.start + room))
            room -= taken[-1].length
        sequences.append((size, taken))
    return sequences


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer())
