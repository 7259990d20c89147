"""Find benchmark passages in training text with spaced seeds.

A seed hashes the words at fixed places of a short window and ignores the
others, so a passage with some words replaced still shares seeds with its
source.  Each shared seed lines a document up with a benchmark item, and the
words that agree along that line decide, in the whole item or in one passage of
it.  Items shorter than a window are looked up word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import broadcast_if_small
from ledgerlens.session import materialize

#: Places of a ten-word window that a seed reads (1) or ignores (0).
MASKS = ("1101100111", "1110010111")
#: Words of a passage, and the share of its or the item's words, in percent, that must stand in the document in line.
PASSAGE, PERCENT = 26, 50
#: Items with fewer words say too little to be found inside a text; they must be all of it.
INSIDE = 4
#: Windows whose hashes one row works out.
RUN = 4
# Letters of scripts that put no space between words; each counts as a word.
_UNSPACED = r"([\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


def _words(text: Column) -> Column:
    """Hashes of the lower-case words: runs of letters and digits, or single letters of unspaced scripts."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $1 ")
    words = F.split(spaced, r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, masks: tuple[str, ...], *kept: str) -> DataFrame:
    """One row per window and mask: ``at`` is the window's first word, ``seed`` its hash.

    Texts are first cut into overlapping runs of a few words, so that a row
    holds little and all hashes of a run are plain compiled expressions.
    """
    span = len(masks[0])
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - span, F.lit(RUN)), lambda at: F.slice("words", at + 1, RUN + span - 1))
    cut = rows.where(F.size("words") >= span).select(*kept, F.posexplode(runs).alias("part", "run"))
    hashes = [
        F.when(F.get("run", F.lit(at + span - 1)).isNotNull(), F.xxhash64(F.lit(m), *(F.get("run", F.lit(at + k)) for k, on in enumerate(mask) if on == "1")))
        for at in range(RUN) for m, mask in enumerate(masks)
    ]
    hashed = cut.select(*kept, "part", F.posexplode(F.array(*hashes)).alias("place", "seed")).where("seed is not null")
    return hashed.select(*kept, (F.col("part") * RUN + F.floor(F.col("place") / len(masks))).cast("int").alias("at"), "seed")


def _short_items(rows: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """(id, item, overlap) of the items under ``span`` words whose words a document holds in a row, or consists of."""
    short = materialize(items.where(F.size("words").between(1, span - 1)), "short")
    found = rows.select("id", F.lit(None).cast(items.schema["item"].dataType).alias("item"), F.lit(1.0).alias("overlap")).limit(0)
    for (size,) in short.select(F.size("words")).distinct().collect():
        whole = ("1" * size,)
        known = _seeds(short.where(F.size("words") == size), whole, "item").select("item", "seed").distinct()
        texts = rows.where(F.size("words") == size) if size < INSIDE else rows
        held = _seeds(texts, whole, "id").join(broadcast_if_small(known, 500_000), "seed")
        found = found.unionByName(held.select("id", "item", F.lit(1.0).alias("overlap")))
    return found.where("id is not null")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                           percent: int = PERCENT, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Documents that hold a benchmark item or a passage of one, words replaced here and there or not.

    Returns one row per contaminated document: the id, ``items`` (sorted item
    ids) and ``overlap`` (largest share of an item's words found in line).
    Items shorter than a seed's window must stand there unchanged, and those of
    under ``INSIDE`` words must be the whole document.  Null texts hold nothing, null
    items match nothing and repeated rows count once.
    """
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("item_words"))
    worded = items.withColumnRenamed("item_words", "words")
    known = materialize(_seeds(worded, masks, "item").withColumnRenamed("at", "item_at").distinct(), "seeds")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    split = rows.select("id", _words(F.col("text")).alias("words"))
    seeds = _seeds(split, masks, "id")
    lines = seeds.join(broadcast_if_small(known, 500_000), "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    lines = materialize(lines.where("id is not null"), "lines")
    held = rows.join(broadcast_if_small(lines.select("id").distinct(), 1_000_000), "id", "left_semi").select("id", _words(F.col("text")).alias("words"))
    pairs = lines.join(broadcast_if_small(items, 20_000), "item").join(held, "id")
    agreeing = F.transform(F.sequence(F.lit(0), F.size("item_words") - 1),
                           lambda i: F.when(i + F.col("shift") >= 0, F.get("words", i + F.col("shift"))) == F.get("item_words", i))
    count = lambda flags: F.size(F.filter(flags, lambda same: same))
    starts = F.sequence(F.lit(0), F.greatest(F.size("agree") - PASSAGE, F.lit(0)))
    passage = F.array_max(F.transform(starts, lambda i: count(F.slice("agree", i + 1, PASSAGE)))) / F.least(F.size("agree"), F.lit(PASSAGE))
    judged = pairs.select("id", "item", agreeing.alias("agree")).select("id", "item", (count(F.col("agree")) / F.size("agree")).alias("overlap"), passage.alias("passage"))
    lined_up = judged.where(F.greatest("overlap", "passage") >= percent / 100).select("id", "item", "overlap")
    lined_up = lined_up.unionByName(_short_items(split, worded, len(masks[0])))
    return lined_up.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"), F.max("overlap").alias("overlap")).withColumnRenamed("id", doc_id)
