"""Join documents whose sets of word shingles overlap, by prefix trees.

Shingles have one global order, rarest first.  Two sets that are similar
enough share a shingle among the first few of each, so documents whose
shingles are all unique drop out at once, and the rest fall into clusters that
no link can leave.  In a cluster the ordered sets form a prefix tree; a set is
compared with all others in one walk that shares the overlap of common
prefixes and leaves a branch as soon as its remaining length cannot reach the
threshold, or all of it is linked already.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import exchange
from ledgerlens.llm.components import components
from ledgerlens.llm.words import mix, shingles, split_words
from ledgerlens.session import materialize

#: Two sets link when PERCENT of their union is shared.
PERCENT = 80
#: Sets of a cluster that one task compares with each other; larger clusters are dealt out in chunks.
CHUNK_SETS = 2000
#: Sets of a large cluster that all its chunks share, so that a family of copies is found in one pass.
SHARED_SETS = 16
#: Parts in which a large cluster's rows look up its size; the lookup table stays under half of the rows.
LOOKUP_PARTS = 1000
_RANK_BITS = np.uint64(58)


class PrefixTree(NamedTuple):
    """Nodes in order of depth; node ``i`` covers the sets ``first[i]:last[i]`` of the sorted order."""

    order: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray
    tokens_at: np.ndarray
    tokens: np.ndarray
    levels: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    is_leaf: np.ndarray


def build_tree(sets: list[np.ndarray]) -> PrefixTree:
    """Prefix tree of distinct ascending sets, long branches cut into pieces that double in length."""
    order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()), dtype=np.int64)
    ranked = [sets[i] for i in order]
    sizes = np.array([len(s) for s in ranked])
    common = np.zeros(len(ranked) + 1, dtype=np.int64)
    for i in range(1, len(ranked)):
        a, b = ranked[i - 1], ranked[i]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])[:1]
        common[i] = differ[0] if len(differ) else n
    nodes, pieces, levels = [], [], [0]
    level = [(-1, 0, len(ranked), 0)]
    while level:
        following = []
        for parent, a, b, start in level:
            end = int(common[a + 1 : b].min()) if b - a > 1 else len(ranked[a])
            stop = min(end, start + max(32, start))
            at = len(nodes)
            nodes.append((parent, a, b, stop, sizes[a:b].min(), sizes[a:b].max(), b - a == 1 and stop == len(ranked[a])))
            pieces.append(ranked[a][start:stop])
            if stop < end:
                following.append((at, a, b, stop))
            elif b - a > 1:
                cuts = [a, *(a + 1 + np.flatnonzero(common[a + 1 : b] == end)), b]
                following += [(at, x, y, stop) for x, y in zip(cuts[:-1], cuts[1:])]
        levels.append(len(nodes))
        level = following
    parent, first, last, depth, shortest, longest, is_leaf = (np.array(c) for c in zip(*nodes))
    tokens_at = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    return PrefixTree(order, parent, first, last, depth, tokens_at, np.concatenate(pieces), np.array(levels), shortest, longest, is_leaf)


def similar(tree: PrefixTree, probe: np.ndarray, wanted: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Places in the sorted order of the ``wanted`` sets that link with ``probe``."""
    size, whole = len(probe), 100 + percent
    reached = np.concatenate([[0], np.cumsum(wanted)])
    overlap, found = np.full(len(tree.parent), -1, dtype=np.int64), []
    for a, b in zip(tree.levels[:-1], tree.levels[1:]):
        nodes = np.arange(a, b)
        above = tree.parent[a:b]
        nodes = nodes[((above < 0) | (overlap[above] >= 0)) & (reached[tree.last[a:b]] > reached[tree.first[a:b]])]
        if not len(nodes):
            break
        starts, lengths = tree.tokens_at[nodes], tree.tokens_at[nodes + 1] - tree.tokens_at[nodes]
        ends = np.cumsum(lengths)
        tokens = tree.tokens[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        at = np.searchsorted(probe, tokens)
        hits = np.concatenate([[0], np.cumsum(probe[np.minimum(at, size - 1)] == tokens)])
        above = tree.parent[nodes]
        so_far = np.where(above >= 0, overlap[above], 0) + hits[ends] - hits[ends - lengths]
        passed = np.where(lengths > 0, at[np.maximum(ends - 1, 0)] if len(at) else 0, 0)
        most = so_far + np.minimum(tree.longest[nodes] - tree.depth[nodes], size - passed)
        alive = whole * most >= percent * (size + tree.shortest[nodes])
        leaf = alive & tree.is_leaf[nodes]
        linked = leaf & (whole * so_far >= percent * (size + tree.longest[nodes]))
        found.append(tree.first[nodes[linked]])
        overlap[nodes[alive & ~leaf]] = so_far[alive & ~leaf]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def linked_groups(sets: list[np.ndarray], family: np.ndarray | None = None, probe: np.ndarray | None = None,
                  within: bool = True, percent: int = PERCENT) -> np.ndarray:
    """A group number per set such that linked sets share it.

    Sets of one ``family`` are known to be connected and are not compared.
    With ``probe``, only links of the sets it marks count, those between two
    of them only if ``within``.
    """
    tree = build_tree(sets)
    group = np.arange(len(sets)) if family is None else family[tree.order]
    probes = np.ones(len(sets), dtype=bool) if probe is None else probe[tree.order]
    left = np.ones(len(sets), dtype=bool) if within else ~probes
    for i in np.flatnonzero(probes):
        left[i] = False
        wanted = left & (group != group[i])
        if wanted.any():
            near = similar(tree, sets[tree.order[i]], wanted, percent)
            if len(near):
                group[np.isin(group, np.append(group[near], group[i]))] = group[i]
    out = np.empty_like(group)
    out[tree.order] = group
    return out


def _digests(blocks: exchange.Blocks, kind: str, percent: int) -> DataFrame:
    """Per document: set size, set fingerprint and, where a link is possible, the ordered set."""

    def keys(table: pa.Table):
        values, _ = shingles(split_words(table["text"]))
        yield exchange.Keys(*np.unique(values, return_counts=True), width=4)

    def digest(table: pa.Table, sums: list[np.ndarray]) -> pa.Table:
        values, bounds = shingles(split_words(table["text"]))
        holders = sums[0][np.unique(values, return_inverse=True)[1]]
        rank = np.minimum(np.log2(np.maximum(holders, 1)), 63).astype(np.uint64)
        ranked = (rank << _RANK_BITS) | (values >> np.uint64(6))
        checks = np.stack([values, mix(values ^ np.uint64(0x2545F4914F6CDD1D))])
        out, seen = [], set()
        for a, b in zip(bounds[:-1], bounds[1:]):
            print_ = checks[:, a:b].sum(axis=1, dtype=np.uint64).tobytes()
            possible = b > a and 100 * int((holders[a:b] > 1).sum()) >= percent * int(b - a)
            out.append((int(b - a), print_ if possible else None, None if not possible or print_ in seen else np.sort(ranked[a:b]).tobytes()))
            seen.add(print_)
        n, prints, sets = zip(*out)
        return pa.table({"id": table["id"], "n": pa.array(n, pa.int64()), "print": pa.array(prints, pa.binary()), "set": pa.array(sets, pa.binary())})

    answers = exchange.totals(exchange.requests(blocks, keys))
    return exchange.with_totals(blocks, answers, digest, f"id {kind}, n long, print binary, set binary")


def _clusters(classes: DataFrame, kind: str, percent: int) -> DataFrame:
    """Groups of documents that no link leaves: chains of shared early shingles."""

    def early(batches):
        for batch in batches:
            ids, keys = [], []
            for i, n, body in zip(batch["id"].to_pylist(), batch["n"].to_pylist(), batch["set"]):
                first = np.frombuffer(body.as_buffer(), np.int64)[: n - -(-percent * n // 100) + 1]
                ids += [i] * len(first)
                keys.append(first)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(ids, batch["id"].type), pa.array(np.concatenate(keys))], names=["id", "key"])

    entries = classes.select("id", "n", "set").mapInArrow(early, f"id {kind}, key long")
    first = entries.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").drop("high")
    return components(entries.join(first, "key").select(F.col("id").alias("a"), F.col("low").alias("b")))


def _look_up(rows: DataFrame, clusters: DataFrame, how: str) -> DataFrame:
    """Join facts of large clusters to their rows, each cluster's rows in many parts."""
    parts = clusters.withColumn("look_up", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))))
    return rows.withColumn("look_up", F.pmod(F.xxhash64("id"), F.lit(LOOKUP_PARTS)).cast("int")).join(parts, ["component", "look_up"], how).drop("look_up")


def _compared(dealt: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links between the families of every (component, chunk, part)."""

    def join(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["set"]]
        family = table["family"].combine_chunks().dictionary_encode().indices.to_numpy()
        probe = table["probe"].to_numpy()
        groups = linked_groups(sets, family, probe, bool(probe.all()) or table["chunk"][0].as_py() == 0, percent)
        one = np.unique(family, return_index=True)[1]
        _, first, which = np.unique(groups[one], return_index=True, return_inverse=True)
        low = one[first[which]]
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(one[one != low])), "b": ids.take(pa.array(low[one != low]))})

    return dealt.select("component", "chunk", "part", "id", "family", "probe", "set").groupBy("component", "chunk", "part").applyInArrow(join, f"a {kind}, b {kind}")


def _links(members: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links within clusters, as many as keep linked documents connected.

    A small cluster is compared whole.  The chunks of a large one are first
    compared each by itself, with a few sets that all chunks share: a family of
    near copies, however large, is connected after that.  Then only the sets
    outside the cluster's largest family still meet all chunks.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > CHUNK_SETS)
    large = materialize(sizes.select("component", F.ceil(F.col("n") / CHUNK_SETS).cast("long").alias("chunks")), "large")
    hashed = F.xxhash64("id", F.lit("chunk"))
    dealt = _look_up(members.select("component", "id", "set"), large, "left").withColumn("chunk", F.coalesce(F.pmod(hashed, "chunks"), F.lit(0)))
    slots = dealt.where("chunks is not null").groupBy("component", "chunks", F.pmod(hashed, F.lit(SHARED_SETS)).alias("slot")).agg(F.min(F.struct("id", "set", "chunk")).alias("one"))
    shared = slots.select("component", "one.*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("to")).where("to != chunk")
    alone = dealt.select("component", "chunk", "id", "set").unionByName(shared.select("component", F.col("to").alias("chunk"), "id", "set"))
    links = materialize(_compared(alone.select("*", F.lit(0).alias("part"), F.col("id").alias("family"), F.lit(True).alias("probe")), kind, percent), "links")
    if large.isEmpty():
        return links

    family = F.coalesce("family", "id").alias("family")
    known = components(links).select(F.col("node").alias("id"), F.col("component").alias("family"))
    rows = materialize(dealt.where("chunks is not null").select("component", "chunks", "chunk", "id").join(known, "id", "left").select("component", "chunks", "chunk", "id", family), "families")
    counts = rows.groupBy("component", "family").agg(F.count("*").alias("n")).groupBy("component")
    split = counts.agg(F.max_by("family", "n").alias("largest"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    split = materialize(split.select("component", "largest", F.ceil(F.col("others") / CHUNK_SETS).cast("long").alias("parts")), "split")
    own = F.when(F.col("family") != F.col("largest"), F.pmod(F.xxhash64("id", F.lit("part")), "parts")).otherwise(-1)
    rows = _look_up(rows, split, "inner").withColumn("own", own).join(members.select("id", "set"), "id")
    columns = ["component", "id", "family", "set"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    probes = rows.where("own >= 0").select(*columns, F.col("own").alias("part"), every("chunks").alias("chunk"), F.lit(True).alias("probe"))
    others = rows.select(*columns, "own", "chunk", every("parts").alias("part"), F.lit(False).alias("probe")).where("part > own").drop("own")
    return links.unionByName(_compared(probes.unionByName(others), kind, percent))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group documents that chains of similar shingle sets connect.

    Returns per row: the id, ``n_shingles`` (distinct five-word shingles) and
    ``component_id``, the smallest id that links reach.  Null and wordless
    texts have no shingles and link with nothing; texts under five words are
    one shingle; repeated rows are copies of each other.  Rows with a null id
    come back with themselves as component unless they link to others.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    blocks = exchange.in_blocks(docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    digests = materialize(_digests(blocks, kind, percent), "digests")
    classes = materialize(
        digests.where("print is not null").groupBy("n", "print").agg(F.min("id").alias("id"), F.max("set").alias("set")).where("id is not null"), "classes")
    clusters = _clusters(classes, kind, percent)
    members = classes.join(clusters.withColumnRenamed("node", "id"), "id")
    reached = components(_links(members, kind, percent))
    named = classes.select("n", "print", F.col("id").alias("node")).join(reached, "node", "left").select("n", "print", F.coalesce("component", "node").alias("component"))
    return digests.drop("set").join(named, ["n", "print"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
