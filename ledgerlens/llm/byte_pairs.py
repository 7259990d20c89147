"""Byte-pair encoding as a streaming transducer with bounded lookahead.

Whether two neighbouring symbols end up in one token depends on the symbols to
their right only as far as a chain of ever earlier merges can reach.  The merge
list bounds that reach, so a long word is read through a window: tokens that
end further than the reach before the window's end can no longer change and are
given out, and the rest stays for the next window.

Decoding is a state machine over the bytes of the tokens: it gives out text as
soon as a character is complete and keeps the bytes of a started one.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_slices

#: Distinct words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: Characters, or tokens, that are handled at a time within one text.
STEP = 1 << 16
_WORD, _SPACE = re.compile("[^\x20\x09-\x0D]+"), re.compile("[\x20\x09-\x0D]")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols right of a boundary that can decide whether a token crosses it.

    A merge ``(left, right)`` crosses the boundary if ``right`` has formed by
    its turn.  Only an earlier merge over the far end of ``right`` prevents
    that, one whose own left part is what then ends there: ``right``, or the
    right part that it was made of, and so on.  So the reach of a merge is the
    length of ``right`` and the longest reach of those.
    """
    size: dict[str, int] = {}
    parts: dict[str, list[str]] = {}
    reach: dict[str, int] = {}

    def beyond(token: str) -> int:
        return max([reach.get(token, 0), *(beyond(part) for part in parts.get(token, ()))])

    for left, right in merges:
        reached = size.get(right, 1) + beyond(right)
        reach[left] = max(reach.get(left, 0), reached)
        size[left + right] = size.get(left, 1) + size.get(right, 1)
        parts.setdefault(left + right, []).append(right)
    return max(reach.values(), default=0)


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply the merge of lowest rank, the leftmost first, until none applies."""
    symbols = list(symbols)
    none = len(ranks)
    found = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
    while found and (best := min(found)) < none:
        i = found.index(best)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        del found[i]
        for k in (i - 1, i):
            if 0 <= k < len(found):
                found[k] = ranks.get((symbols[k], symbols[k + 1]), none)
    return symbols


class Transducer:
    """Encodes and decodes with the merge list of a tokenizer file.

    The tokenizer must split at white space and drop it, as its words are
    encoded one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, tuple[int, ...]] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, given out as soon as no later symbol can change them."""
        symbols, held, window = iter(symbols), [], self.window
        while True:
            more = list(islice(symbols, window + 1 - len(held)))
            held += more
            if len(held) <= window:
                break
            # The last symbol held may carry the word's end, so it waits for the next window.
            at = 0
            for token in merged(held[:window], self.ranks):
                at += len(token)
                if at > window - self.lookahead:
                    at -= len(token)
                    break
                yield token
            held = held[at:]
        if held:
            held[-1] += self.suffix
            yield from merged(held, self.ranks)

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        """Ids of what the tokenizer never merges with its surroundings: letters, a digit, signs."""
        if piece not in self._pieces:
            if len(self._pieces) > KNOWN_WORDS:
                self._pieces.clear()
            self._pieces[piece] = tuple(map(self.ids.__getitem__, self.stream(piece)))
        return self._pieces[piece]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words without white space or special tokens."""
        text = " ".join(words)
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        plain = text.split(" ")
        if len(plain) != len(words):  # some word holds white space beyond ASCII
            for word in words if len(words) > 1 else ():
                self._learn([word])
            if len(words) == 1:
                self._known[words[0]] = tuple(i for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text) for i in self._piece_ids(piece))
            return
        found: list[tuple[int, ...]] = [()] * len(words)
        at, end = 0, len(plain[0])
        for piece, (start, _) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start >= end:
                at += 1
                end += 1 + len(plain[at])
            found[at] += self._piece_ids(piece)
        self._known.update(zip(words, found))

    def _segments(self, text: str) -> Iterator[str]:
        """The text in parts of about ``STEP`` characters that end between words."""
        at = 0
        while at < len(text):
            gap = _SPACE.search(text, at + STEP)
            end = gap.end() if gap else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """Token ids of a text, some at a time."""
        known = self._known
        for segment in self._segments(text or ""):
            words = _WORD.findall(segment)
            if new := [word for word in set(words) if word not in known]:
                if len(known) + len(new) > KNOWN_WORDS:
                    known.clear()
                    new = list(set(words))
                marked = [word for word in new if self._special and self._special.search(word)]
                self._learn([word for word in new if word not in marked])
                for word in marked:
                    parts = self._special.split(word)
                    self._learn(parts[::2])
                    known[word] = tuple(i for k, part in enumerate(parts) for i in ((self.special[part],) if k % 2 else known[part]))
            yield np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32)

    def spelling(self, readable: bool) -> tuple[dict[int, bytes], int]:
        """The bytes that each id stands for, and how many to leave out at the start.

        ``readable`` gives the text that the tokens were made of, with one
        space after every word.  Otherwise the tokens stand as the vocabulary
        spells them, one space between two, which is what a tokenizer file
        without a decoder asks for.
        """
        if not readable:
            return {i: b" " + token.encode() for i, token in self.tokens.items()}, 1
        letters = byte_letters()
        special = {i: token.encode() + b" " for token, i in self.special.items()}
        plain = {
            i: bytes(letters[c] for c in token.removesuffix(self.suffix)) + b" " * token.endswith(self.suffix)
            for token, i in self.ids.items()
        }
        return plain | special, 0


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Visible characters of Latin-1 stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def decode(ids: np.ndarray, spelling: dict[int, bytes], skip: int = 0) -> Iterator[str]:
    """Text of a row of ids, some at a time; a character that several tokens share comes out with its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), STEP):
        body = b"".join(map(spelling.__getitem__, ids[at : at + STEP].tolist()))
        yield machine.decode(body[0 if at else skip :])
    yield machine.decode(b"", True)


_TRANSDUCERS: dict[str, Transducer] = {}


def _transducer(path: str) -> Transducer:
    """The worker's transducer for a tokenizer file, read once."""
    if path not in _TRANSDUCERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TRANSDUCERS[path] = Transducer(path)
    return _TRANSDUCERS[path]


def encoded_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, encoded with the tokenizer file ``tokenizer``.

    Returns the id and ``ids`` (array of int), without ids added around the
    text.  A null or empty text has none; repeated rows are encoded each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(tokenizer)
        for batch in text_slices(batches):
            found = [np.concatenate([np.zeros(0, np.int32), *machine.encode(t.as_py())]) for t in batch["text"]]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch["id"], ids], names=[doc_id, "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"`{doc_id}` {kind}, ids array<int>")


def decoded_texts(encoded: DataFrame, tokenizer: str, doc_id: str = "doc_id", ids: str = "ids", readable: bool = False) -> DataFrame:
    """Text of every row of ids; keeps the ids.

    Returns the id, ``ids`` and ``decoded``: the tokens as the vocabulary
    spells them, or with ``readable`` the words that they were made of.  Null
    or no ids give an empty text; an id that the vocabulary lacks is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, skip = _transducer(tokenizer).spelling(readable)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = (np.asarray(r.values) if r.is_valid else np.zeros(0, np.int32) for r in part["ids"])
                texts = pa.array(["".join(decode(row, spelling, skip)) for row in rows], pa.string())
                yield pa.RecordBatch.from_arrays([part["id"], part["ids"], texts], names=[doc_id, "ids", "decoded"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    rows = encoded.select(F.col(doc_id).alias("id"), F.col(ids).alias("ids"))
    return rows.mapInArrow(run, f"`{doc_id}` {kind}, ids array<int>, decoded string")
