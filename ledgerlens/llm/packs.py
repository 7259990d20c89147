"""Look up corpus-wide totals from within compressed packs of documents.

Like ``exchange``, for operators that read their texts several times: every
pack holds the neighbouring rows of one input partition, compressed, and is
written once.  Asking needs no shuffle of texts at all, and bringing the answers
back moves the compressed packs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.exchange import BLOCK_BYTES, REQUEST, SHARD_BYTES, Keys, _pack, _summed, _table, small, wide
from ledgerlens.llm.words import text_slices
from ledgerlens.session import materialize

ANSWER = "block long, family int, shard int, totals binary, keys long, total long"


class Packs(NamedTuple):
    """Rows (``block``, ``pack``), and how many bits of a key name its shard."""

    rows: DataFrame
    bits: int


def _packed(part: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(part)
    return sink.getvalue().to_pybytes()


def _unpacked(pack: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(pack).read_all().combine_chunks()


def in_packs(rows: DataFrame, text: str = "text") -> Packs:
    """Write rows in packs of about ``BLOCK_BYTES`` of text; a small table makes a single pack."""
    total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for number, part in enumerate(text_slices(batches, text, BLOCK_BYTES)):
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([_packed(part)], pa.binary())], names=["block", "pack"])

    few = rows.coalesce(max(1, -(-total // BLOCK_BYTES)))
    return Packs(materialize(few.mapInArrow(pack, "block long, pack binary"), "packs"), max(1, int(total // SHARD_BYTES).bit_length()))


def requests(packs: Packs, keys: Callable[[pa.Table], Iterable[Keys]]) -> DataFrame:
    """One row per pack, key family and shard, with the distinct keys asked for."""
    bits = packs.bits
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pack in zip(batch["block"].to_pylist(), batch["pack"]):
                out = []
                for family, (found, counts, width) in enumerate(keys(_unpacked(pack.as_buffer()))):
                    cuts = [0, *np.searchsorted(found, edges), len(found)]
                    out += [
                        (block, family, shard, width, _pack(found[a:b], bits, width), small(counts[a:b]))
                        for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a
                    ]
                yield from _table(out, REQUEST).to_batches()

    return packs.rows.mapInArrow(ask, REQUEST)


def totals(asked: DataFrame) -> DataFrame:
    """Answer every request with the keys' corpus-wide totals.

    One answer of each shard also tells ``keys``, the number of its distinct
    keys with a count, and ``total``, the sum of their counts.
    """

    def answer(table: pa.Table) -> pa.Table:
        sums, which, cuts = _summed(table)
        back = [small(part) for part in np.split(sums[which], cuts)]
        rest = [0] * (len(back) - 1)
        return pa.table({
            "block": table["block"], "family": table["family"], "shard": table["shard"], "totals": pa.array(back, pa.binary()),
            "keys": [int((sums > 0).sum()), *rest], "total": [int(sums.sum()), *rest],
        })

    return asked.groupBy("family", "shard").applyInArrow(answer, ANSWER)


def census(answers: DataFrame, family: int) -> tuple[int, int]:
    """Distinct keys of a family with a count, and the sum of all its counts."""
    row = answers.where(F.col("family") == family).agg(F.sum("keys"), F.sum("total")).first()
    return row[0] or 0, row[1] or 0


def with_totals(packs: Packs, answers: DataFrame, use: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Run ``use(rows, totals of each key family)`` over every pack."""

    def join(table: pa.Table, back: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        for row in sorted(back.to_pylist(), key=lambda r: (r["family"], r["shard"])):
            found.setdefault(row["family"], []).append(wide(row["totals"]))
        none = np.zeros(0, np.int64)
        sums = [np.concatenate(found[k]) if k in found else none for k in range(1 + max(found, default=0))]
        return use(_unpacked(table["pack"][0].as_buffer()), sums)

    back = answers.select("block", "family", "shard", "totals")
    return packs.rows.groupBy("block").cogroup(back.groupBy("block")).applyInArrow(join, schema)
