"""Trigram similarity of two texts, as built-in array expressions.

Text is lower-cased and split into runs of letters and digits; each run is
padded with two spaces before and one after, and its 3-character slices form a
set.  Similarity is the size of the intersection over the size of the union,
0 when either set is empty or a text is null.  Everything stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    slices = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2),
                              lambda i: F.substring(p, i, 3)))
    return F.coalesce(F.array_distinct(F.flatten(slices)), F.array().cast("array<string>"))


def similarity(a: Column, b: Column) -> Column:
    ta, tb = trigrams(a), trigrams(b)
    union = F.size(F.array_union(ta, tb))
    inter = F.size(F.array_intersect(ta, tb))
    return (F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0))
            .otherwise(inter.cast("double") / union.cast("double")))
