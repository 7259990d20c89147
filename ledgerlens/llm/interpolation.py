"""Deleted interpolation: a bigram language model scored over a whole corpus.

The probability of a token after its predecessor mixes three maximum-likelihood
estimates: the bigram's, the unigram's and the uniform one over the vocabulary
and one unknown token.  The mixture weights depend on how often the predecessor
was seen (one bucket per power of two) and are learned by expectation
maximisation on all training documents, each left out of the counts that it is
judged by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import packs
from ledgerlens.llm.words import mix, split_words
from ledgerlens.session import materialize

SMOOTHING = 0.1
BUCKETS = 64
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with one end per text, the bigram hashes, and the texts' bounds."""
    words = split_words(column)
    tokens = np.insert(words.hashes, words.bounds[1:], _END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.concatenate([[_START], tokens[:-1]])
    before[bounds[:-1]] = _START
    return tokens, mix(before * np.uint64(0x9FB21C651E98DF25) + tokens), bounds


def _counted(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the number of known occurrences of each, and where each occurrence is."""
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, weights=known, minlength=len(distinct)), at


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, 0)


def _estimates(pair: np.ndarray, before: np.ndarray, single: np.ndarray, total: float | np.ndarray, vocabulary: int) -> np.ndarray:
    """The three estimates of every token, one column each."""
    uniform = np.full(len(pair), 1 / (vocabulary + 1))
    return np.stack([pair / np.maximum(before, 1), single / np.maximum(total, 1), uniform], axis=1)


def fit_weights(estimates: np.ndarray, bucket: np.ndarray, times: np.ndarray | None = None, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation maximisation; row ``i`` counts ``times[i]`` times.

    Each bucket starts from, and is steadied by, the weights of all tokens
    together; a bucket without tokens keeps those.
    """
    times = np.ones(len(bucket)) if times is None else times

    def learn(rows: np.ndarray, times: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
        weights = prior.copy()
        for _ in range(rounds):
            share = rows * weights
            share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
            weights = times @ share + strength * prior
            weights /= weights.sum()
        return weights

    even = np.full(3, 1 / 3)
    overall = learn(estimates, times, even, 1.0)
    out = np.tile(overall, (BUCKETS, 1))
    for b in np.unique(bucket):
        out[b] = learn(estimates[bucket == b], times[bucket == b], overall, 5.0)
    unseen = out[0, 1:].sum()
    out[0] = [0, out[0, 1] / unseen, out[0, 2] / unseen]
    return out


def tuning_cells(corpus: packs.Packs, answers: DataFrame, total: int, vocabulary: int) -> DataFrame:
    """Estimates for all training tokens, each document left out of its own counts.

    Tokens with the same bucket and nearly the same estimates share a row, with
    their number ``n`` and the sums of their bigram and unigram estimates, so
    the rows stay few however many tokens there are.
    """

    def cells(table: pa.Table, sums: list[np.ndarray]) -> pa.Table:
        tokens, pairs, bounds = _tokens(table["text"])
        sizes = np.diff(bounds)
        text = np.repeat(np.arange(len(table)), sizes)

        def elsewhere(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
            at = np.unique(values, return_inverse=True)[1]
            _, own, counts = np.unique(at * len(table) + text, return_inverse=True, return_counts=True)
            return np.maximum(seen[at] - counts[own], 0)

        single, pair = elsewhere(tokens, sums[0]), elsewhere(pairs, sums[1])
        before = np.concatenate([[0], single[:-1]])
        before[bounds[:-1]] = single[bounds[1:] - 1]
        found = _estimates(np.minimum(pair, before), before, single, total - sizes[text], vocabulary)[:, :2]
        level = np.where(found > 0, np.minimum(np.round(-4 * np.log2(np.maximum(found, 1e-70))), 1022), 1023).astype(np.int64)
        train = table["train"].to_numpy()[text]
        cell, at = np.unique(((_bucket(before) << 20) + (level[:, 0] << 10) + level[:, 1])[train], return_inverse=True)
        add = lambda values: np.bincount(at, weights=values[train], minlength=len(cell))
        return pa.table({"cell": cell, "n": add(np.ones(len(tokens))), "pair": add(found[:, 0]), "single": add(found[:, 1])})

    rows = packs.with_totals(corpus, answers, cells, "cell long, n double, pair double, single double")
    return rows.groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("n", "pair", "single")))


def _tuned(cells: DataFrame, vocabulary: int) -> np.ndarray:
    """The weight table that the cells teach."""
    found = cells.orderBy("cell").toArrow()
    n = found["n"].to_numpy()
    estimates = np.stack([found["pair"].to_numpy() / n, found["single"].to_numpy() / n, np.full(len(n), 1 / (vocabulary + 1))], axis=1)
    return fit_weights(estimates, found["cell"].to_numpy() >> 20, n)


def interpolated_scores(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text; learn from the rows where ``train`` holds.

    Returns per row: the id, ``held_out`` (not trained on), ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-0.1 unigram) and ``score``, both log10 probabilities of
    the whole text.  A null text is an empty one; repeated rows are scored and
    counted each time; without training rows every token is unknown.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    corpus = packs.in_packs(rows)

    def counts(table: pa.Table) -> Iterator[packs.Keys]:
        tokens, pairs, bounds = _tokens(table["text"])
        known = np.repeat(table["train"].to_numpy(), np.diff(bounds))
        yield packs.Keys(*_counted(tokens, known)[:2])
        yield packs.Keys(*_counted(pairs, known)[:2], width=5)

    answers = materialize(packs.totals(packs.requests(corpus, counts)), "totals")
    vocabulary, total = packs.census(answers, 0)
    weights = _tuned(tuning_cells(corpus, answers, total, vocabulary), vocabulary)

    def score(table: pa.Table, sums: list[np.ndarray]) -> pa.Table:
        tokens, pairs, bounds = _tokens(table["text"])
        distinct, at = np.unique(tokens, return_inverse=True)
        one = sums[0][at]
        two = sums[1][np.unique(pairs, return_inverse=True)[1]]
        before = np.concatenate([[0], one[:-1]])
        before[bounds[:-1]] = sums[0][np.searchsorted(distinct, _END)]
        chance = (_estimates(np.minimum(two, before), before, one, total, vocabulary) * weights[_bucket(before)]).sum(axis=1)
        base = np.log10((one + SMOOTHING) / (total + SMOOTHING * (vocabulary + 1)))
        by_text = lambda values: np.add.reduceat(values, bounds[:-1])
        return pa.table({
            doc_id: table["id"], "held_out": ~table["train"].to_numpy(), "n_tokens": np.diff(bounds),
            "n_known": by_text((one > 0).astype(np.int64)), "train_tokens": np.full(len(table), total, np.int64),
            "base_score": by_text(base), "score": by_text(np.log10(chance)),
        })

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return packs.with_totals(corpus, answers, score, schema)
