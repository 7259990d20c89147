"""Find catalog entries that were probably made twice, by how alike their names are.

Names are compared as sets of trigrams, each set in one order that puts rare
trigrams first.  Two sets that are alike enough share a trigram near the start
of both: how near follows from their sizes and the likeness asked for.  So each
name is looked up by its first trigrams only, and most of the names it meets
there are ruled out by positions, sizes and a few bits, before any sets are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.similarity import trigrams
from ledgerlens.operators.ordering import default_chunks

#: Names of a part, where many names share a trigram.
PART_NAMES = 1000


def clean_name(name: Column) -> Column:
    """Lower case, outer blanks removed and inner runs of them made one."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def _code(gram: Column) -> Column:
    """A trigram's three code points as one number, which compares faster than text."""
    first, second, third = (F.ascii(F.substring(gram, i, 1)).cast("long") for i in (1, 2, 3))
    return F.shiftleft(first, 42) + F.shiftleft(second, 21) + third


def _looked_up_by(names: DataFrame, threshold: float) -> DataFrame:
    """One row per name and ``gram`` among its first ones: its position ``at``, all ``grams``, their ``bits``, and the gram's ``parts``.

    Every trigram sets one of 64 bits; ``parts`` grows with the number of names that hold the gram.
    """
    grams = names.select("name", F.explode(F.transform(trigrams(F.col("name")), _code)).alias("gram"))
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("gram"), F.lit(64)))
    ordered = (grams.join(often, "gram").groupBy("name")
               .agg(F.sort_array(F.collect_list(F.struct("often", "gram"))).alias("ordered"), F.bit_or(bit).alias("bits")))
    # Sets of n trigrams share at least threshold * n, so one of all but that many and one more is shared.
    first = F.size("ordered") - F.ceil(F.size("ordered") * F.lit(threshold) - F.lit(1e-9)).cast("int") + 1
    return (ordered.select("name", "bits", F.col("ordered.gram").alias("grams"), F.posexplode(F.slice("ordered", F.lit(1), first)).alias("at", "_gram"))
            .select("name", "bits", "grams", "at", "_gram.gram", F.ceil(F.col("_gram.often") / PART_NAMES).cast("int").alias("parts")))


def _near_names(names: DataFrame, threshold: float) -> DataFrame:
    """``name_a``, ``name_b`` and ``similarity`` of different names that are alike enough."""
    keys = _looked_up_by(names, threshold)
    tasks = default_chunks(names)
    # The names that hold a common trigram are dealt into parts, and each part meets all of them.
    a = keys.select("gram", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int").alias("part"),
                    *[F.col(c).alias(f"{c}_a") for c in ("name", "bits", "grams", "at")])
    b = keys.select("gram", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                    *[F.col(c).alias(f"{c}_b") for c in ("name", "bits", "grams", "at")])
    size_a, size_b = F.size("grams_a"), F.size("grams_b")
    needed = (size_a + size_b) * F.lit(threshold / (1 + threshold)) - F.lit(1e-9)
    # If this is the first trigram that both hold, they share no more than it and what follows it.
    most = F.least(size_a - F.col("at_a"), size_b - F.col("at_b"))
    # A bit that only one of them has stands for at least one trigram that the other lacks.
    apart = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (a.repartition(tasks, "gram", "part").join(b.repartition(tasks, "gram", "part"), ["gram", "part"])
            .filter((most >= needed) & (size_a + size_b - apart >= 2 * needed) & (F.col("name_a") < F.col("name_b")))
            .select("name_a", "name_b", (size_a + size_b).alias("_sizes"), shared.alias("_shared"))
            .withColumn("similarity", F.col("_shared").cast("double") / (F.col("_sizes") - F.col("_shared")).cast("double"))
            .filter(F.col("similarity") >= F.lit(threshold)).select("name_a", "name_b", "similarity").distinct())


def duplicate_products(products: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of active products' names with a trigram similarity of at least ``threshold``.

    ``name_a`` comes before ``name_b``; a name that several products hold
    stands beside itself with similarity 1.  ``products_a`` and ``products_b``
    count the products with each name.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(f"threshold must be above 0.5 and at most 1, got {threshold}")
    names = (products.filter(F.col("active")).groupBy(clean_name(F.col("name")).alias("name"))
             .agg(F.count(F.lit(1)).alias("products")))
    near = _near_names(names, threshold)
    held = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("products").alias(f"products_{side}"))
    same = names.filter(F.col("products") > 1).select(
        F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"),
        F.col("products").alias("products_a"), F.col("products").alias("products_b"))
    return near.join(held("a"), "name_a").join(held("b"), "name_b").select(same.columns).unionByName(same)


def merged_products(products: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of the active products that share their clean name and unit with others.

    The lowest id of such a group is kept; its own row names itself.
    """
    named = products.filter(F.col("active")).select("id", clean_name(F.col("name")).alias("name"), "unit").filter(F.col("name") != "")
    groups = named.groupBy("name", "unit").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return named.join(groups, ["name", "unit"]).select("id", "kept_id")


def merge_catalog(products: DataFrame, merged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The catalog after a merge: kept products hold the joint stock, the others none and are inactive."""
    stock = products.join(merged, "id").groupBy("kept_id").agg(F.sum(F.col("quantity").cast("long")).alias("_stock"))
    joined = products.join(merged, "id", "left").join(stock, "kept_id", "left")
    kept, touched = F.col("id") == F.col("kept_id"), F.col("kept_id").isNotNull()
    return joined.withColumns({
        "quantity": F.when(kept, F.col("_stock")).when(touched, 0).otherwise(F.col("quantity")),
        "active": F.when(touched, kept).otherwise(F.col("active")),
        "updated_at": F.when(touched, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")),
    }).select(products.columns)


def merge_ledger(movements: DataFrame, merged: DataFrame) -> DataFrame:
    """The ledger with the movements of merged products under the kept ones."""
    to = merged.select(F.col("id").alias("product_id"), "kept_id")
    return (movements.join(to, "product_id", "left")
            .withColumn("product_id", F.coalesce("kept_id", "product_id")).select(movements.columns))
