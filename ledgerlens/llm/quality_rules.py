"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule compares one share (symbols, capitals, repeated lines, ...) with a
cutoff.  One half of the good labelled documents tells how unusual every value
of a share is in texts of that length, and a document is as unusual as its most
unusual share.  The other half chooses one limit per stratum of length, which
sets the cutoffs of all rules together: an exact binomial test must show that
they reject fewer than ``risk`` of the good documents between them, at a
confidence shared out over every limit that is tried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix, running_hash, span_hash, split_words, text_bytes, text_slices
from ledgerlens.session import materialize

RISK, DOUBT = 0.01, 0.05
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Strata are texts of up to so many words, and longer ones.
STRATA = (100, 300, 1000, 3000)
#: Steps into which a share is divided; a cutoff is one of them.
STEPS = 200
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
_SHARES = {"n_symbols": "word_chars", "n_dup_lines": "n_lines", "n_repeat_words": "n_words", "n_capitals": "word_chars", "n_marks": "word_chars"}


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text, by name; see :func:`judged_documents`."""
    data, offsets = text_bytes(column)
    words = split_words(column, fold_case=False)
    texts = len(offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    byte = data
    code_point = (byte & 0xC0) != 0x80
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    capital = (byte >= 65) & (byte <= 90)
    letter = capital | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    n_words = np.diff(words.bounds)
    of_word = np.repeat(np.arange(texts), n_words)

    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:] |= np.append(byte == 10, False)[:-1]
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = np.where((ends > starts) & (byte[np.maximum(ends - 1, 0)] == 10 if len(byte) else False), ends - 1, ends)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    of_line = np.searchsorted(offsets, starts, side="right") - 1
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))
    lines = span_hash(running_hash(data), starts, ends) ^ salt[of_line]
    first = np.zeros(len(lines), dtype=bool)
    first[np.unique(lines, return_index=True)[1]] = True

    h = words.hashes
    windows = mix(h[:-2] * np.uint64(0x9FB21C651E98DF25) + h[1:-1] * np.uint64(0xD6E8FEB86659FD93) + h[2:]) ^ salt[of_word[:-2]]
    within = np.flatnonzero(of_word[:-2] == of_word[2:])
    _, which, counts = np.unique(windows[within], return_inverse=True, return_counts=True)
    again = np.zeros(len(h), dtype=bool)
    for k in range(3):
        again[within[counts[which] > 1] + k] = True
    by = lambda index, flags=None: np.bincount(index, weights=flags, minlength=texts).astype(np.int64)
    return dict(zip(_COUNTS, [
        n_words, per_text(code_point & ~space), per_text(_SYMBOL[byte]), by(of_line, ~first), by(of_word, again),
        by(of_line), per_text(capital), per_text(~letter & ~space)], strict=True))


def most_rejections(good: int, risk: float, doubt: float) -> int:
    """Largest count of rejected good documents that proves a rate under ``risk``; -1 if none does."""
    total, k = 0.0, 0
    while k <= good:
        log = math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(risk) + (good - k) * math.log1p(-risk)
        total += math.exp(log)
        if total > doubt:
            break
        k += 1
    return k - 1


def fit_cutoffs(counts: list[tuple[int, str, int, bool, int]], risk: float = RISK, doubt: float = DOUBT) -> dict[tuple[int, str], int]:
    """Cutoff step per (stratum, rule) from rows (stratum, rule, step, good, documents).

    Among the cutoffs that pass the test, the one that rejects most poor
    documents less five times the good ones wins; a rule that gains nothing,
    or has too few labels, gets no cutoff.
    """
    table: dict[tuple[int, str], np.ndarray] = {}
    for stratum, rule, step, good, n in counts:
        table.setdefault((stratum, rule), np.zeros((2, STEPS + 2), np.int64))[int(good), step + 1] += n
    tries = max(1, len(table)) * STEPS
    out = {}
    for key, held in table.items():
        above = held[:, ::-1].cumsum(axis=1)[:, ::-1]
        gain = np.where(above[1] <= most_rejections(int(held[1].sum()), risk, doubt / tries), above[0] - 5 * above[1], -1)[1:]
        if gain.max() > 0:
            out[key] = int(len(gain) - 1 - gain[::-1].argmax())
    return out


def rarity(counts: list[tuple[int, str, int, int]]) -> dict[tuple[int, str], list[int]]:
    """How unusual each step of a rule is per stratum, from rows (stratum, rule, step, good documents).

    One unit is a twentieth of a halving of the documents at or above the step.
    """
    table: dict[tuple[int, str], np.ndarray] = {}
    for stratum, rule, step, n in counts:
        table.setdefault((stratum, rule), np.zeros(STEPS + 1))[step] += n
    tails = {key: (held[::-1].cumsum()[::-1] + 1) / (held.sum() + 1) for key, held in table.items()}
    return {key: np.minimum(STEPS, np.floor(-20 * np.log2(tail))).astype(int).tolist() for key, tail in tails.items()}


def _unusual(levels: dict[tuple[int, str], list[int]]) -> Column:
    """A document's highest rarity over all rules; 0 where no good document of its stratum is known."""
    found = [F.when(F.col("stratum") == s, F.get(F.lit(steps), _step(rule))) for (s, rule), steps in sorted(levels.items())]
    return F.greatest(F.lit(0), F.lit(0), *found)


def judged_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", risk: float = RISK) -> DataFrame:
    """Judge every text by fixed rules and by cutoffs learned from ``labels`` (id, quality 0 or 1).

    Returns per row: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    more than half in repeated three-word windows) and ``kept``.  A null text
    has no words and fails; labels with a null id or quality are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = text_statistics(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(found[c].astype(np.int64)) for c in _COUNTS)], names=["id", *_COUNTS])

    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS)
    stratum = sum((F.col("n_words") > n).cast("int") for n in STRATA)
    counted = materialize(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(count, schema).withColumn("stratum", stratum), "statistics")
    marked = labels.select(F.col(doc_id).alias("id"), (F.col(quality) == 1).alias("good")).dropna().distinct()
    labelled = counted.join(marked, "id").withColumn("half", F.pmod(F.xxhash64("id"), F.lit(2)))
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in _SHARES])).alias("s")
    seen = labelled.where("good and half = 0").select("stratum", steps).groupBy("stratum", "s.rule", "s.step").count().collect()
    unusual = _unusual(rarity([tuple(r) for r in seen]))
    tried = labelled.where("half = 1").groupBy("stratum", unusual.alias("step"), "good").count().collect()
    limits = fit_cutoffs([(r["stratum"], "all", r["step"], r["good"], r["count"]) for r in tried], risk)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    poor = F.lit(False)
    for (s, _), limit in sorted(limits.items()):
        poor = poor | ((F.col("stratum") == s) & (unusual >= limit))
    return counted.select(F.col("id").alias(doc_id), *_COUNTS[:5], failed.alias("base_failed"), (~failed & ~poor).alias("kept"))


def _step(rule: str) -> Column:
    return F.least(F.lit(STEPS), F.floor(STEPS * F.col(rule) / F.greatest(F.col(_SHARES[rule]), F.lit(1)))).cast("int")
