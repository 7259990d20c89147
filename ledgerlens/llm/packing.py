"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Every task keeps one array: how many of its open sequences stand at each fill
level.  A document's last partial window goes to the level where the sum of the
squared counts ends smallest, which keeps different levels open and few
sequences at each.  Levels are a sixteenth of a window wide, so a task holds
some dozen open sequences, however many documents it packs; a document that
overshoots its sequence is cut, and its end is placed anew.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import split_words, text_bytes, text_slices

WINDOW = 4096
END_ID = 2
#: Fill levels of a window.
LEVELS = 16
#: What cutting a document adds to the change of the sum of squares.
CUT_COST = 2
#: Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 2_000_000


class WordIds:
    """Token ids by word, for tokenizers that split at white space and drop it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * total, np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used += total

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of every text, each followed by the end id."""
        words, (data, _) = split_words(texts), text_bytes(texts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct
        if new.any():
            body = data.tobytes()
            self._learn(distinct[new], [body[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
        at = np.searchsorted(self.hashes, distinct)[which]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[words.bounds]
        return [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(cuts[:-1], cuts[1:])]


_WORD_IDS: dict[str, WordIds] = {}


class Packer:
    """Open sequences of one task by fill level; pieces are (document, start, ids, document's length)."""

    def __init__(self, window: int):
        self.window, self.step = window, -(-window // LEVELS)
        self.count = [0] * LEVELS
        self.open: list[list[tuple[int, list]]] = [[] for _ in range(LEVELS)]

    def place(self, size: int) -> int | None:
        """The level whose newest sequence should take ``size`` ids, fewer than a window; None opens a new one.

        It is the place that leaves the sum of the squared counts smallest.  What
        doesn't fit counts as a sequence of its own and, being a cut, costs extra.
        """
        count, step, window = self.count, self.step, self.window
        best, least = None, 2 * count[size // step] + 1
        for level, sequences in enumerate(self.open):
            if sequences:
                end = sequences[-1][0] + size
                change = 1 - 2 * count[level]
                if end > window:
                    change += 2 * count[(end - window) // step] + 1 + CUT_COST
                elif end < window:
                    change = change + 2 * count[end // step] + 1 if end // step != level else 0
                if change < least:
                    best, least = level, change
        return best

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        """Place a document; gives every sequence that became full."""
        start, total = len(ids) - len(ids) % self.window, len(ids)
        for at in range(0, start, self.window):
            yield [(doc, at, ids[at : at + self.window], total)]
        while start < total:
            level = self.place(total - start)
            fill, sequence = (0, []) if level is None else self.open[level].pop()
            if level is not None:
                self.count[level] -= 1
            part = ids[start : start + self.window - fill]
            sequence.append((doc, start, part, total))
            start, fill = start + len(part), fill + len(part)
            if fill == self.window:
                yield sequence
            else:
                self.count[fill // self.step] += 1
                self.open[fill // self.step].append((fill, sequence))

    def close(self) -> Iterator[list]:
        """Cut the few sequences still open into full ones; what is left over into powers of two, which need no padding."""
        rest = [p for sequences in reversed(self.open) for _, sequence in sequences for p in sequence]
        left = sum(len(p[2]) for p in rest)
        sequence, room = [], 0
        for doc, start, ids, total in rest:
            while len(ids):
                room = room or (self.window if left >= self.window else 1 << (left.bit_length() - 1))
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield sequence
                    sequence = []


def packed_sequences(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Pack every document, tokenised by the file ``tokenizer``, into sequences of ``window`` ids.

    The tokenizer must split at white space and drop it.  Returns per piece of
    a document: the id, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, the ids.  Every task
    packs its own rows.  A null or empty text is the end id alone; repeated
    rows are packed each time.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _WORD_IDS:
            _WORD_IDS[tokenizer] = WordIds(tokenizer)
        words, packer = _WORD_IDS[tokenizer], Packer(window)
        number = TaskContext.get().partitionId() << 33
        id_type = None

        def rows(sequences: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for sequence in sequences:
                at = 0
                for doc, start, ids, total in sequence:
                    out.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, number, at, ids))
                    at += len(ids)
                number += 1
            if out:
                columns = list(zip(*out))
                arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
                if keep_ids:
                    arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in text_slices(batches):
            id_type = batch["id"].type
            found = words.encode(batch["text"])
            yield from rows(s for doc, ids in zip(batch["id"].to_pylist(), found) for s in packer.add(doc, ids))
        yield from rows(packer.close())

    names = [doc_id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][: 8 if keep_ids else 7]
    schema = f"`{doc_id}` {kind}, " + ", ".join(f"`{n}` long" for n in names[1:7]) + ", ids array<int>" * keep_ids
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(pack, schema)
