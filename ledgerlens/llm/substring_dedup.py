"""Remove long byte strings that an earlier document already holds.

A string of ``min_bytes`` is sent to one place by the smallest hash among the
short grams inside it, so equal strings meet and neighbouring strings travel
together as one segment.  Segments whose gram occurs once in the corpus stop
there.  Where different segments meet, a Burrows-Wheeler transform of them is
searched breadth first: intervals of suffixes grow by one byte to the left per
round, each round fixes the places where the common prefix of neighbours has
just that length, and after ``min_bytes`` rounds the places still open lie
between equal strings.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import exchange
from ledgerlens.llm.words import mix, powers, running_hash, span_hash, text_bytes
from ledgerlens.session import materialize

MIN_BYTES = 50
GRAM_BYTES = 24
#: Bytes of segments that are searched together.
MERGE_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols, by doubling ranks of seven symbols."""
    n, padded = len(symbols), np.concatenate([symbols, np.zeros(6, symbols.dtype)]).astype(np.int64)
    key, reach = np.zeros(n, np.int64), 7
    for k in range(7):
        key = key * 257 + padded[k : n + k]
    while reach < depth:
        rank = np.unique(key, return_inverse=True)[1].astype(np.int64) + 1
        key = rank * (n + 1)
        key[: max(0, n - reach)] += rank[reach:]
        reach *= 2
    return np.argsort(key, kind="stable")


def string_classes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and the places in it where the first ``length`` symbols change.

    Symbol 0 ends a segment; strings that hold it are never told apart, and
    never join two classes of strings without it.
    """
    n = len(symbols)
    order = _suffix_order(symbols, length)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_symbol] = np.arange(n)
    cut = np.zeros(n + 1, dtype=bool)
    cut[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    owner = np.full(n, -1, dtype=np.int64)
    for _ in range(length):
        rows = _ranges(low, high - low)
        rows_owner = np.repeat(np.arange(len(low)), high - low)
        inner = before[rows] > 0
        rows, rows_owner = rows[inner], rows_owner[inner]
        if not len(rows):
            break
        to = step[rows]
        owner[to] = rows_owner
        if 8 * len(to) > n:
            to = np.flatnonzero(owner >= 0)
        else:
            to.sort()
        whose, symbol = owner[to], before[by_symbol[to]]
        owner[to] = -1
        new = np.ones(len(to) + 1, dtype=bool)
        new[1:-1] = (to[1:] != to[:-1] + 1) | (whose[1:] != whose[:-1]) | (symbol[1:] != symbol[:-1])
        edges = np.flatnonzero(new)
        low, high = to[edges[:-1]], to[edges[1:] - 1] + 1
        fresh = ~cut[high]
        low, high = low[fresh], high[fresh]
        cut[high] = True
    return order, cut[:n]


def first_holders(segments: list[np.ndarray], holders: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of ``length`` bytes in every segment, the smallest holder of a segment with it."""
    sizes = np.array([len(s) + 1 for s in segments])
    starts = np.cumsum(sizes) - sizes
    symbols = np.zeros(sizes.sum(), np.uint16)
    symbols[_ranges(starts, sizes - 1)] = np.concatenate(segments).astype(np.uint16) + 1
    held = np.full(len(symbols), _LAST)
    counts = sizes - length  # a size includes the end of its segment
    whole = _ranges(starts, counts)
    held[whole] = np.repeat(holders, counts)
    order, cut = string_classes(symbols, length)
    least = np.minimum.reduceat(held[order], np.flatnonzero(cut))
    held[order] = least[np.cumsum(cut) - 1]
    return np.split(held[whole], np.cumsum(counts)[:-1])


class _Segments(NamedTuple):
    """Runs of strings with one key: string starts ``first:last`` in the block's bytes."""

    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray


def _segments(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, length: int, gram: int) -> _Segments:
    n = len(data) - length + 1
    if n <= 0:
        return _Segments(np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    least = mix((sums[gram:] - sums[:-gram]) * powers(len(sums) - gram)[1])
    span, reach = length - gram + 1, 1
    while reach < span:
        more = min(reach, span - reach)
        least, reach = np.minimum(least[:-more], least[more:]), reach + more
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][text]
    new = np.ones(n + 1, dtype=bool)
    new[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:]
    keep = inside[first]
    first, last = first[keep], last[keep]
    # the smallest of many hashes is small, so it is hashed anew to spread the keys evenly
    return _Segments(mix(least[first] + np.uint64(1)), first, last, text[first])


def _shared(table: pa.Table, sums: list[np.ndarray], length: int, gram: int):
    """Segments of a block whose key the corpus holds twice, and their distinct contents by key."""
    data, offsets = text_bytes(table["text"])
    running = running_hash(data)
    found = _segments(data, offsets, running, length, gram)
    twice = sums[0][np.unique(found.key, return_inverse=True)[1]] > 1 if len(found.key) else np.zeros(0, bool)
    found = _Segments(*(c[twice] for c in found))
    body = span_hash(running, found.first, found.last + length - 1)
    ids = table["id"].fill_null(_LAST).to_numpy()[found.text]
    order = np.lexsort((ids, body, found.key))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (found.key[order][1:] != found.key[order][:-1]) | (body[order][1:] != body[order][:-1])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return data, offsets, found, ids, order[new], which


def _held_earlier(key: np.ndarray, ids: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Per string of every segment, whether a segment with a smaller id holds it too.

    Equal segments are looked at once, and only keys with unequal segments are searched.
    """
    if not len(key):
        return np.zeros(0, np.uint8)
    starts = np.cumsum(sizes) - sizes
    body = span_hash(running_hash(data), starts, starts + sizes)
    order = np.lexsort((ids, body, key))
    new_key, new = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)
    new_key[1:] = key[order][1:] != key[order][:-1]
    new[1:] = new_key[1:] | (body[order][1:] != body[order][:-1])
    one, group = order[new], np.cumsum(new_key)[new] - 1
    mixed = np.bincount(group)[group] > 1
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    counts = sizes - length + 1
    least = np.repeat(ids[one], counts[one])
    if mixed.any():
        found = first_holders([data[starts[i] : starts[i] + sizes[i]] for i in one[mixed]], ids[one[mixed]], length)
        least[np.repeat(mixed, counts[one])] = np.concatenate(found)
    first = np.cumsum(counts[one]) - counts[one]
    return (least[_ranges(first[which], counts)] < np.repeat(ids, counts)).astype(np.uint8)


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES, keep_text: bool = False) -> DataFrame:
    """Cut every byte that lies in a ``min_bytes`` string of a document with a smaller id.

    Strings are judged on the input as it is.  Returns per row: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut), ``kept_sha256`` and,
    with ``keep_text``, the remaining bytes as ``kept``.  Null texts are empty;
    texts under ``min_bytes`` stay whole; rows with equal ids never cut each
    other; a null id counts as the largest.
    """
    gram = max(1, min(GRAM_BYTES, min_bytes // 2))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = exchange.in_blocks(rows)
    bits = blocks.bits + 1

    def keys(table: pa.Table):
        data, offsets = text_bytes(table["text"])
        found = _segments(data, offsets, running_hash(data), min_bytes, gram)
        yield exchange.Keys(*np.unique(found.key, return_counts=True), width=4)

    def ask(table: pa.Table, sums: list[np.ndarray]) -> pa.Table:
        data, _, found, ids, distinct, _ = _shared(table, sums, min_bytes, gram)
        shard = (found.key[distinct] >> np.uint64(64 - bits)).astype(np.int64)
        out, block = [], table["block"][0].as_py()
        for part in np.split(distinct, np.flatnonzero(np.diff(shard)) + 1) if len(distinct) else []:
            first, size = found.first[part], found.last[part] - found.first[part] + min_bytes - 1
            out.append((block, int(found.key[part[0]] >> np.uint64(64 - bits)), found.key[part].tobytes(), ids[part].tobytes(), size.astype(np.int32).tobytes(), data[_ranges(first, size)].tobytes()))
        return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate(
            [("block", pa.int64()), ("shard", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()), ("body", pa.binary())])})

    def answer(table: pa.Table) -> pa.Table:
        rows = [tuple(np.frombuffer(table[c][i].as_buffer(), k) for c, k in (("keys", np.uint64), ("ids", np.int64), ("sizes", np.int32), ("body", np.uint8))) for i in range(len(table))]
        parts = -(-sum(len(r[3]) for r in rows) // MERGE_BYTES)
        width = np.uint64((1 << (64 - bits)) // parts)
        edges = (np.uint64(table["shard"][0].as_py()) << np.uint64(64 - bits)) + np.arange(1, parts, dtype=np.uint64) * width
        cuts = [[0, *np.searchsorted(r[0], edges), len(r[0])] for r in rows]
        ends = [np.concatenate([[0], np.cumsum(r[2], dtype=np.int64)]) for r in rows]
        back: list[list[np.ndarray]] = [[] for _ in rows]
        for part in range(parts):
            spans = [(c[part], c[part + 1]) for c in cuts]
            pieces = [(r[0][a:b], r[1][a:b], r[2][a:b].astype(np.int64), r[3][e[a] : e[b]]) for r, e, (a, b) in zip(rows, ends, spans)]
            found = _held_earlier(*(np.concatenate(c) for c in zip(*pieces)), min_bytes)
            strings = np.cumsum([int((p[2] - min_bytes + 1).sum()) for p in pieces])
            for out, flags in zip(back, np.split(found, strings[:-1])):
                out.append(flags)
        packed = [exchange.small(np.concatenate(b)) for b in back]
        return pa.table([table["block"], pa.array(np.ones(len(table), np.int32)), table["shard"], pa.array(packed, pa.binary())], names=["block", "family", "shard", "totals"])

    def cut(table: pa.Table, sums: list[np.ndarray]) -> pa.Table:
        data, offsets, found, ids, distinct, which = _shared(table, sums, min_bytes, gram)
        removed = np.zeros(len(data) + 1, np.int64)
        if len(distinct):
            counts = found.last - found.first
            at = np.cumsum(counts[distinct]) - counts[distinct]
            gone = sums[1][_ranges(at[which], counts)] > 0
            gone |= np.repeat(ids > ids[distinct][which], counts)
            starts = _ranges(found.first, counts)[gone]
            removed += np.bincount(starts, minlength=len(data) + 1)
            removed[min_bytes:] -= np.bincount(starts, minlength=len(data) + 1)[:-min_bytes]
        gone = np.cumsum(removed)[:-1] > 0
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            lost = gone[a:b]
            kept = data[a:b][~lost].tobytes()
            spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
            out.append((int(b - a), int(lost.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c) for c in zip(*out)]
        return pa.table([table["id"], *columns[: 5 if keep_text else 4]], names=[doc_id, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 6 if keep_text else 5])

    counted = materialize(exchange.totals(exchange.requests(blocks, keys)), "grams")
    asked = exchange.with_totals(blocks, counted, ask, "block long, shard int, keys binary, ids binary, sizes binary, body binary")
    earlier = asked.groupBy("shard").applyInArrow(answer, exchange.ANSWER)
    schema = f"`{doc_id}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return exchange.with_totals(blocks, counted.unionByName(earlier), cut, schema)
