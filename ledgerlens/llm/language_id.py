"""Name the language of a text by cross-parsing it against labelled samples.

A suffix automaton per language holds every substring of a sample.  A text is
read from left to right and cut wherever the current phrase stops occurring in
the sample; the language whose sample needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_slices

#: Labelled documents read per language, letters of them that the automaton holds, and letters of one excerpt.
SAMPLE_DOCS = 120
SAMPLE_LETTERS = 40_000
EXCERPT = 100
#: Letters with a column of their own in the phrase tables; transitions by all others are looked up.
COLUMNS = 62
#: A text is parsed in pieces of this many letters, so that long texts run in parallel.
PIECE = 512
UNKNOWN = "und"
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
_FOLD = np.arange(0x110000, dtype=np.uint32)
_FOLD[_LETTER] = [ord(chr(i).lower()[0]) for i in np.flatnonzero(_LETTER)]


def _folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts (0 between words), and each text's bounds; texts without letters are empty."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    codes = np.where(_LETTER[codes], _FOLD[codes], 0)
    keep = codes > 0
    keep[:-1] |= codes[1:] > 0
    letters = np.concatenate([[0], np.cumsum(codes > 0)])
    has = letters[bounds[1:]] > letters[bounds[:-1]]
    keep &= np.repeat(has, np.diff(bounds))
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


class Phrases(NamedTuple):
    """Suffix automaton: a flat table over (state, letter), and sorted keys for the letters without a column.

    An entry holds twice the next state, plus one where the letter cannot
    extend the phrase and a new one starts with it.
    """

    table: np.ndarray
    keys: np.ndarray
    entries: np.ndarray
    starts: np.ndarray

    def rare(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Entries of letters that have no column."""
        key = state * len(self.starts) + letter
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.entries[at], self.starts[letter])


def phrase_table(sample: np.ndarray, alphabet: int, letters: int) -> Phrases:
    """Suffix automaton of ``sample``, whose codes under ``alphabet`` (of ``letters`` in all) get columns."""
    moves, link, size, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        state = len(moves)
        moves.append({})
        size.append(size[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if size[p] + 1 == size[q]:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                size.append(size[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    starts = np.ones(letters, np.int64)
    for c, to in moves[0].items():
        starts[c] = 2 * to + 1
    table = np.tile(starts[:alphabet].astype(np.int32), (len(moves), 1))
    state, letter, to = np.array([(s, c, t) for s, row in enumerate(moves) for c, t in row.items()], np.int64).reshape(-1, 3).T
    held = letter < alphabet
    table[state[held], letter[held]] = 2 * to[held]
    keys, entries = (state * letters + letter)[~held], 2 * to[~held]
    order = np.argsort(keys)
    return Phrases(table.ravel(), np.append(keys[order], np.iinfo(np.int64).max), np.append(entries[order], 0), starts)


class Parser:
    """Phrase tables of all languages over one alphabet: gap, unseen letter, then the samples' letters by frequency."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        folded = [_folded([samples[k]])[0] for k in self.languages]
        letters, counts = np.unique(np.concatenate(folded), return_counts=True)
        seen = letters[letters > 0][np.argsort(-counts[letters > 0], kind="stable")]
        self.code = np.ones(0x110000, np.int32)
        self.code[0] = 0
        self.code[seen] = np.arange(2, 2 + len(seen))
        self.alphabet = 2 + min(len(seen), COLUMNS)
        self.tables = [phrase_table(self.code[f], self.alphabet, 2 + len(seen)) for f in folded]

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per letter (one row per text, one column per language), and the texts' lengths."""
        codes, bounds = _folded(texts)
        codes, lengths = self.code[codes].astype(np.int64), np.diff(bounds)
        pieces = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(lengths)), pieces)
        start = bounds[:-1][text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(PIECE, bounds[1:][text] - start)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        counts = np.zeros((len(self.tables), len(text)), np.int64)
        columns = np.where(codes < self.alphabet, codes, 1)
        rare = codes >= self.alphabet
        some = rare.any()
        for phrases, count in zip(self.tables, counts):
            table = phrases.table
            state = np.zeros(len(text), np.int64)
            for step, n in enumerate(live):
                at = start[:n] + step
                move = table[state[:n] * self.alphabet + columns[at]]
                if some and len(other := np.flatnonzero(rare[at])):
                    move[other] = phrases.rare(state[other], codes[at[other]])
                count[:n] += move & 1
                state[:n] = move >> 1
        total = np.stack([np.bincount(text, weights=c + 1, minlength=len(lengths)) for c in counts], axis=1)
        return total / np.maximum(lengths, 1)[:, None], lengths


_PARSERS: dict[int, tuple[dict[str, str], Parser]] = {}


def sampled_letters(texts: list[str], budget: int = SAMPLE_LETTERS) -> str:
    """Excerpts from all over every text, in equal shares; what short texts leave goes to the longer ones."""
    folded = [f for t in texts if len(f := _folded([t])[0])]
    parts: dict[int, str] = {}
    for done, i in enumerate(sorted(range(len(folded)), key=lambda i: len(folded[i]))):
        letters, share = folded[i], budget // (len(folded) - done)
        if len(letters) >= share:
            n = max(1, share // (EXCERPT + 1))
            size = max(0, share // n - 1)
            letters = np.concatenate([np.append(letters[a : a + size], 0) for a in np.linspace(0, len(letters) - size, n).astype(int)])
        else:
            letters = np.append(letters, 0)
        budget -= len(letters)
        parts[i] = "".join(map(chr, letters)).replace("\0", " ")
    return "".join(parts[i] for i in sorted(parts))


def _samples(docs: DataFrame, learn: Column) -> dict[str, str]:
    """Letters per language from a fixed number of labelled documents, chosen by the hash of their id."""
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_DOCS)
    # a text longer than the whole budget comes as parts from all over it
    size, n = SAMPLE_LETTERS // 40, F.length("text")
    spread = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.substring(F.col("text"), (i * (n - size) / 39).cast("int") + 1, F.lit(size)))
    text = F.when(n > SAMPLE_LETTERS, F.array_join(spread, "\n")).otherwise(F.col("text"))
    rows = labelled.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).select("lang", "id", text.alias("text")).collect()
    out: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, str(r.id), r.text)):
        out.setdefault(row.lang, []).append(row.text)
    return {k: sampled_letters(v) for k, v in out.items()}


def predicted_languages(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict the language of every text from labelled rows where ``learn`` holds.

    Returns per row: the id, ``lang_pred`` (a label seen in learning, or
    ``und`` for a null text or one without letters) and ``score`` (the share
    of phrases that the runner-up needs, from 0.5 for a tie up to 1; 0 for
    ``und``).  Ties go to the first label in order.  Without labelled rows
    every text is ``und``.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    named = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.coalesce(learn, F.lit(False)).alias("learn"))
    samples = docs.sparkSession.sparkContext.broadcast(_samples(named, F.col("learn")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = samples.value
        if texts and (key := hash(tuple(sorted(texts.items())))) not in _PARSERS:
            _PARSERS.clear()
            _PARSERS[key] = Parser(texts)
        parser = _PARSERS[key] if texts else None
        for batch in text_slices(batches):
            if parser is None:
                best, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            else:
                rate, letters = parser.phrases(batch["text"].to_pylist())
                first = rate.argmin(axis=1)
                ordered = np.sort(rate, axis=1)
                second = ordered[:, 1] if rate.shape[1] > 1 else np.full(len(rate), np.inf)
                score = np.where(letters > 0, 1 - ordered[:, 0] / np.maximum(ordered[:, 0] + second, 1e-9), 0.0)
                best = [parser.languages[i] if n else UNKNOWN for i, n in zip(first, letters)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best, pa.string()), pa.array(score)], names=[doc_id, "lang_pred", "score"])

    return named.select("id", "text").mapInArrow(predict, f"`{doc_id}` {kind}, lang_pred string, score double")
