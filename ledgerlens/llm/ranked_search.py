"""Ranked search of texts by term impact, with documents ordered by vector length.

A document is a vector of impacts, one for each query term that it holds; a
query weighs the terms, and the score is their inner product.  Every task reads
its documents from the longest vector to the shortest, in buckets:

* where the bucket's longest vector times the query's is too short for a place
  among the best, the bucket and all after it are skipped (Cauchy-Schwarz);
* within a bucket, the query's heaviest coordinates are summed and only the
  rest of both vectors is bounded by their lengths;
* what may still win is scored exactly, in whole numbers.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.best import FOUND, Best, best_overall
from ledgerlens.llm.words import Words, split_words, text_bytes, text_slices
from ledgerlens.session import fresh_folder, materialize

#: Queries that meet all documents together.
BLOCK_QUERIES = 1000
BUCKET_DOCS = 4096
#: Coordinates of a query that are summed before the rest is bounded.
HEAVY_TERMS = 8
#: About so many documents give each query a first score to beat; this changes no result.
FIRST_DOCS = 20_000
#: Percent of a document's impact that depends on its length.
LENGTH_PERCENT = 75

_TERM = np.arange(256, dtype=np.uint8)
_TERM[:128] = [b if chr(b).isalnum() else 32 for b in range(128)]


def split_terms(column: pa.Array | pa.ChunkedArray) -> Words:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case for A-Z."""
    data, offsets = text_bytes(column)
    plain = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM[data]))
    return split_words(plain)


class Corpus(NamedTuple):
    """Documents with a term, and all their terms."""

    docs: int
    terms: int


class Queries(NamedTuple):
    """Query ``i`` holds the terms ``at[i]``, as places in the vocabulary, ``times[i]`` times each; weights go by term."""

    at: list[np.ndarray]
    times: list[np.ndarray]
    weights: np.ndarray


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: its number of terms, and the count of each term of the vocabulary in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in text_slices(batches):
            found = split_terms(batch["text"])
            sizes = np.diff(found.bounds)
            at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            hit = vocabulary[at] == found.hashes
            row = np.repeat(np.arange(len(sizes)), sizes)[hit]
            cells, times = np.unique(row * len(vocabulary) + at[hit], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(len(sizes) + 1) * len(vocabulary)).astype(np.int32))
            out = pa.RecordBatch.from_arrays([
                batch["id"], pa.array(sizes),
                pa.ListArray.from_arrays(ends, pa.array((cells % len(vocabulary)).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
            ], names=["id", "n", "terms", "times"])
            yield out.filter(pa.array(sizes > 0))

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


def document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary stands."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch["terms"].flatten()), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["term", "docs"])

    out = np.zeros(size, np.int64)
    found = counts.select("terms").mapInArrow(add, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    out[found["term"].to_numpy()] = found["docs"].to_numpy()
    return out


def impact_vectors(counts: DataFrame, corpus: Corpus, weights: np.ndarray) -> DataFrame:
    """Impacts of every document's terms, and the length of the vector that they form.

    Both sides of the inner product take the root of a term's weight, so that
    common terms, which decide little, make no vector long.
    """
    shared = counts.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["terms"].value_lengths()).astype(np.int64)
            terms, times = np.asarray(batch["terms"].flatten()), np.asarray(batch["times"].flatten()).astype(np.int64)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.asarray(batch["n"]) * corpus.docs // corpus.terms
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            ends = np.cumsum(np.concatenate([[0], sizes]))
            squares = np.concatenate([[0], np.cumsum(shared.value[terms] * impacts.astype(np.float64) ** 2)])
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(v)) for v in (terms, impacts.astype(np.int32))]
            norm = np.sqrt(np.maximum(np.diff(squares[ends]), 0)) * (1 + 1e-6) + 1
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(norm), *lists], names=["id", "norm", "terms", "impacts"])

    return counts.mapInArrow(weigh, "id long, norm double, terms array<int>, impacts array<int>")


class Bucket:
    """Documents of similar vector length, with the places of every term."""

    def __init__(self, batch: pa.RecordBatch, roots: np.ndarray):
        self.ids, self.norms = np.asarray(batch["id"]), np.asarray(batch["norm"])
        sizes = np.asarray(batch["terms"].value_lengths()).astype(np.int64)
        self.terms, self.impacts = np.asarray(batch["terms"].flatten()), np.asarray(batch["impacts"].flatten()).astype(np.int64)
        self.ends = np.cumsum(np.concatenate([[0], sizes]))
        order = np.argsort(self.terms, kind="stable")
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.values = self.impacts[order] * roots[self.terms[order]]
        self.places = np.searchsorted(self.terms[order], np.arange(len(roots) + 1))

    def bounds(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """No document's score with the query exceeds these."""
        heavy = np.argsort(-query)[:HEAVY_TERMS]
        summed, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for k in heavy:
            place = slice(self.places[at[k]], self.places[at[k] + 1])
            summed[self.docs[place]] += query[k] * self.values[place]
            squares[self.docs[place]] += self.values[place] ** 2
        rest = math.sqrt(max(query @ query - query[heavy] @ query[heavy], 0))
        return (summed + rest * np.sqrt(np.maximum(self.norms**2 - squares, 0))) * (1 + 1e-9) + 1

    def scores(self, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents."""
        sizes = self.ends[chosen + 1] - self.ends[chosen]
        ends = np.cumsum(np.concatenate([[0], sizes]))
        cells = np.repeat(self.ends[chosen] - ends[:-1], sizes) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[cells]] * self.impacts[cells])])
        return sums[ends[1:]] - sums[ends[:-1]]


def best_documents(vectors: DataFrame, queries: Queries, size: int, floor: np.ndarray) -> DataFrame:
    """The best documents per query with a score of at least ``floor``."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, floor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, floor = shared.value
        roots, best = np.sqrt(queries.weights), Best(len(queries.at), size, floor)
        sides = [times * roots[at] for at, times in zip(queries.at, queries.times)]
        lengths = [math.sqrt(side @ side) for side in sides]
        weights = np.zeros(len(roots), np.int64)
        for batch in (b.slice(at, BUCKET_DOCS) for b in batches for at in range(0, len(b), BUCKET_DOCS)):
            bucket = Bucket(batch, roots)
            longest = bucket.norms.max()
            for i, (at, times) in enumerate(zip(queries.at, queries.times)):
                if longest * lengths[i] * (1 + 1e-9) < best.floor[i]:
                    continue
                chosen = np.flatnonzero(bucket.bounds(at, sides[i]) >= best.floor[i])
                weights[at] = times * queries.weights[at]
                scores = bucket.scores(chosen, weights)
                weights[at] = 0
                wins = scores >= best.floor[i]
                if wins.any():
                    best.add(i, scores[wins], bucket.ids[chosen[wins]])
        yield best.batch()

    return best_overall(vectors.sortWithinPartitions(F.desc("norm")).mapInArrow(run, FOUND), size)


def ranked_documents(
    docs: DataFrame, queries: DataFrame, size: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query: str = "text",
) -> DataFrame:
    """The ``size`` documents that match each query text best.

    A term is a run of ASCII letters and digits and of characters beyond
    ASCII, in lower case for A-Z.  With N documents that hold a term, L terms
    in all, n terms in the document and df documents with the query's term,
    its weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  It adds, for
    each time that it stands in the query, its weight times
    ``10**9 tf div (1000 tf + 8 m)``, where tf counts it in the document and
    ``m = 25 + 75 n N div L``.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``
    (above 0); equal scores go by smaller document id.  Null and empty texts
    have no terms.  Every row counts as a document, but one that repeats id and
    score is listed once; of several query texts with one id the first in order
    counts.  Ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    asked = materialize(queries.groupBy(F.col(query_id).alias("id")).agg(F.min(query).alias("text")), "queries")
    schema = f"`{query_id}` {queries.schema[query_id].dataType.simpleString()}, rank int, `{doc_id}` long, score long"
    folder = fresh_folder(spark, "ranked-documents")
    spark.createDataFrame([], schema).write.parquet(folder)
    blocks = -(-asked.count() // BLOCK_QUERIES)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow()
        found = split_terms(block["text"])
        vocabulary, places = np.unique(found.hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        counts = materialize(term_counts(texts, vocabulary), "term-counts")
        corpus = Corpus(*(v or 0 for v in counts.agg(F.count(F.lit(1)), F.sum("n")).first()))
        if not corpus.docs:
            continue
        frequency = document_frequencies(counts, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * corpus.docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
        each = [np.unique(places[a:b], return_counts=True) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        block_queries = Queries([at for at, _ in each], [times for _, times in each], weights)
        vectors, floor = impact_vectors(counts, corpus, weights), np.ones(len(each), np.int64)
        if (parts := corpus.docs // FIRST_DOCS) > 1:
            first = impact_vectors(counts.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0), corpus, weights)
            for row in best_documents(first, block_queries, size, floor).where(F.col("rank") == size).collect():
                floor[row["slot"]] = row["score"]
        names = spark.createDataFrame(pa.table({"slot": np.arange(len(each)), query_id: block["id"]}))
        (best_documents(vectors, block_queries, size, floor).join(F.broadcast(names), "slot")
         .select(query_id, F.col("rank").cast("int"), F.col("id").alias(doc_id), "score")
         .write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)
