"""Look up corpus-wide totals of hashed keys from within blocks of documents.

Texts are dealt into blocks of a few megabytes.  Each block asks once for each
of its distinct keys, with its own count; shards of the key space add the
counts up and answer every block in the order it asked.  A key that half the
corpus holds is one entry per block, so no key can overload a shard, and no
row is ever made for a single occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
SHARD_BYTES = 32 << 20


class Keys(NamedTuple):
    """Sorted distinct keys with counts; ``width`` bytes of each are compared beside its shard.

    Eight bytes compare keys whole.  With fewer, unequal keys of a shard may
    share a total: one in 2**(8 * width) for every key in the shard, however
    large the corpus.
    """

    keys: np.ndarray
    counts: np.ndarray
    width: int = 8


class Blocks(NamedTuple):
    """Rows with a ``block`` column, and how many bits of a key name its shard."""

    rows: DataFrame
    bits: int


def in_blocks(rows: DataFrame, text: str = "text") -> Blocks:
    """Deal rows into blocks of about ``BLOCK_BYTES`` of text."""
    total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-total // BLOCK_BYTES))
    return Blocks(
        rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(count))),
        max(1, int(total // SHARD_BYTES).bit_length()),
    )


def _pack(keys: np.ndarray, bits: int, width: int) -> bytes:
    rest = (keys << np.uint64(bits)) >> np.uint64(64 - 8 * width)
    return np.ascontiguousarray(rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(packed) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def small(values: np.ndarray) -> bytes:
    """How many values, then a byte for each; those above 254 follow in the narrowest type that holds them."""
    large = values[values > 254]
    kind = np.min_scalar_type(int(large.max(initial=0)))
    return len(values).to_bytes(8, "little") + np.minimum(values, 255).astype(np.uint8).tobytes() + large.astype(kind).tobytes()


def wide(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:8], "little")
    values = np.frombuffer(packed, np.uint8, count, 8).astype(np.int64)
    large = np.flatnonzero(values == 255)
    if len(large):
        values[large] = np.frombuffer(packed, f"<u{(len(packed) - 8 - count) // len(large)}", offset=8 + count)
    return values


REQUEST = "block long, family int, shard int, width int, keys binary, counts binary"
ANSWER = "block long, family int, shard int, totals binary"


def requests(blocks: Blocks, keys: Callable[[pa.Table], Iterable[Keys]]) -> DataFrame:
    """One row per block, key family and shard, with the distinct keys asked for."""
    bits = blocks.bits
    edges = (np.arange(1, 1 << bits, dtype=np.uint64)) << np.uint64(64 - bits)

    def ask(table: pa.Table) -> pa.Table:
        block, out = table["block"][0].as_py(), []
        for family, (found, counts, width) in enumerate(keys(table)):
            cuts = [0, *np.searchsorted(found, edges), len(found)]
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    out.append((block, family, shard, width, _pack(found[a:b], bits, width), small(counts[a:b])))
        return _table(out, REQUEST)

    return blocks.rows.groupBy("block").applyInArrow(ask, REQUEST)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = table["width"][0].as_py()
    parts = [_unpack(k.as_buffer(), width) for k in table["keys"]]
    counts = np.concatenate([wide(c.as_py()) for c in table["counts"]])
    _, which = np.unique(np.concatenate(parts), return_inverse=True)
    return np.bincount(which, weights=counts), which, np.cumsum([len(p) for p in parts])[:-1]


def totals(asked: DataFrame) -> DataFrame:
    """Answer every request with the keys' corpus-wide totals."""

    def answer(table: pa.Table) -> pa.Table:
        sums, which, cuts = _summed(table)
        back = [small(part) for part in np.split(sums[which], cuts)]
        return pa.table([table["block"], table["family"], table["shard"], pa.array(back, pa.binary())], names=["block", "family", "shard", "totals"])

    return asked.groupBy("family", "shard").applyInArrow(answer, ANSWER)


def with_totals(blocks: Blocks, answers: DataFrame, use: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Run ``use(rows, totals of each key family)`` over every block."""

    def join(table: pa.Table, back: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        for row in sorted(back.to_pylist(), key=lambda r: (r["family"], r["shard"])):
            found.setdefault(row["family"], []).append(wide(row["totals"]))
        none = np.zeros(0, np.int64)
        return use(table, [np.concatenate(found[k]) if k in found else none for k in range(1 + max(found, default=0))])

    return blocks.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)


def crc_part(doc_id: str | Column, parts: int) -> Column:
    """Remainder of crc32 of an id's decimal text, the split that holds documents out (null id: 0)."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))
