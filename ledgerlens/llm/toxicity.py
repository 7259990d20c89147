"""Score toxicity with a learned, weighted lexicon.

Texts are folded first: accents and look-alike letters become plain letters and
digits or signs that stand for letters are read as them.  One Aho-Corasick pass
then adds the weights of all lexicon words, less those inside harmless phrases,
and a logistic curve turns the sum and its density into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents, chosen by the hash of their id, from which words and weights are learned.
SAMPLE_DOCS = 12_000
#: Documents that must share a word or phrase.
MIN_DOCS = 5
#: Least log-odds of a lexicon word, and least standard errors above zero.
MIN_WEIGHT, MIN_ERRORS = 2.0, 3.0

# Digits and signs read as the letters they stand for.
_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
_SIGNS = {"@": "a", "$": "s", "!": "i"}
# Cyrillic and Greek letters that look like Latin ones.
_ALIKE = dict(zip("абвгеёзијкмнорсстухѕіԁԛԝαβεικνορτυχ", "abbreezijkmhopcctyxsidqwabeikvoptux"))


def _plain(c: str) -> str:
    c = c.lower()[:1]
    c = _ALIKE.get(c, c)
    c = _ALIKE.get(unicodedata.normalize("NFKD", c)[:1], unicodedata.normalize("NFKD", c)[:1]).lower()
    return c if c.isalpha() else " "


class _Fold(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = out = "" if unicodedata.category(c) in ("Mn", "Cf") else _DIGITS.get(c) or _plain(c)
        return out


_FOLD = _Fold()
_SIGN = re.compile(r"[@$!](?=[^\W_])")


def folded(text: str | None) -> str:
    """Plain lower-case words between single or repeated spaces, with a space at both ends."""
    text = text or ""
    if "@" in text or "$" in text or "!" in text:
        text = _SIGN.sub(lambda m: _SIGNS[m[0]], text)
    return f" {text.translate(_FOLD)} "


class Lexicon:
    """Weights of words, and harmless phrases around them.

    A phrase spares the very use of the word that stands in it, once, whatever
    other phrases that use belongs to.
    """

    def __init__(self, words: dict[str, float], exceptions: set[str]):
        import ahocorasick

        self.machine = ahocorasick.Automaton()
        for word, weight in words.items():
            self.machine.add_word(f" {word} ", (weight, 0))
        for phrase in exceptions:
            first, second = phrase.split()
            self.machine.add_word(f" {phrase} ", (None, 0 if second in words else len(second) + 1))
        if words:
            self.machine.make_automaton()
        self.empty = not words

    def features(self, text: str | None) -> tuple[float, float, float]:
        """One, the log of the added weight and the log of the weight per hundred words."""
        if self.empty:
            return 1.0, 0.0, 0.0
        plain = folded(text)
        held: dict[int, float] = {}
        spared = set()
        for end, (weight, back) in self.machine.iter(plain):
            if weight is None:
                spared.add(end - back)
            else:
                held[end] = weight
        found = sum(weight for end, weight in held.items() if end not in spared)
        return (1.0, math.log1p(found), math.log1p(100 * found / len(plain.split()))) if found else (1.0, 0.0, 0.0)


def fit_curve(features: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _log_odds(toxic: int, clean: int) -> tuple[Column, Column]:
    """How much a term speaks for a toxic document, and the standard error of that."""
    a, b = F.col("toxic"), F.col("clean")
    cells = a + 0.5, F.lit(toxic) - a + 0.5, b + 0.5, F.lit(clean) - b + 0.5
    return F.log(cells[0] * cells[3] / cells[1] / cells[2]), F.sqrt(sum(1 / c for c in cells))


def _counted(sample: DataFrame, terms) -> DataFrame:
    """Toxic and clean documents per term, ``terms(text)`` being the distinct ones of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                held[toxic].update(terms(text))
        names = sorted(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([held[k][n] for n in names], pa.int64()) for k in (1, 0))], names=["term", "toxic", "clean"])

    return sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learned_lexicon(sample: DataFrame, toxic: int, clean: int) -> tuple[dict[str, float], set[str]]:
    """Words that mark toxic documents beyond chance, and two-word phrases around them that only clean documents share."""
    odds, error = _log_odds(toxic, clean)
    counts = _counted(sample, lambda t: set(folded(t).split())).where((F.col("toxic") >= MIN_DOCS) & (odds >= MIN_WEIGHT) & (odds >= MIN_ERRORS * error))
    words = {r["term"]: r["odds"] for r in counts.select("term", odds.alias("odds")).collect()}

    def phrases(text: str) -> set[str]:
        found = folded(text).split()
        return {f"{a} {b}" for a, b in zip(found, found[1:]) if (a in words) != (b in words)}

    harmless = _counted(sample, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= MIN_DOCS)).collect() if words else []
    return words, {r["term"] for r in harmless}


def _features(rows: DataFrame, key: str, kind: str, words: dict[str, float], exceptions: set[str]) -> DataFrame:
    """The three features of every text beside the column ``key``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(words, exceptions)
        for batch in batches:
            found = np.array([lexicon.features(t) for t in batch["text"].to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch[key], *(pa.array(c) for c in found.T)], names=[key, "a", "b", "c"])

    return rows.select(key, "text").mapInArrow(match, f"{key} {kind}, a double, b double, c double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Score every text; learn from the rows of ``labels`` (id, toxic 0 or 1) where ``learn`` holds.

    Returns per row: the id, ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.5).  Null and empty texts hold no lexicon word and score low;
    without labels every text scores 0.
    """
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marked = labels.where(learn).select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = marked.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS)
    sample = rows.join(F.broadcast(chosen), "id").select("text", "toxic").persist()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    words, exceptions = learned_lexicon(sample, totals.get(1, 0), totals.get(0, 0))

    known = _features(sample, "toxic", "int", words, exceptions).toPandas()
    sample.unpersist()
    curve = fit_curve(known[["a", "b", "c"]].to_numpy(), known["toxic"].to_numpy()) if len(known) else np.array([-30.0, 0, 0])
    found = _features(rows, "id", kind, words, exceptions)
    score = 1 / (1 + F.exp(-sum(F.lit(float(w)) * F.col(c) for w, c in zip(curve, "abc"))))
    return found.select(F.col("id").alias(doc_id), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
