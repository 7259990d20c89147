"""Ranked product search and paging through the catalog.

Matching is a substring test on name, code and description; trigram
similarity only ranks the matches, it never admits a row.  The term's
trigrams are a literal, folded once by the optimizer.  The total number of
matches is a scalar subquery, so no row-count window pulls the matches into
one partition, and paging keeps only offset+limit rows after a top-N sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.similarity import similarity
from ledgerlens.functions.text import contains_pattern
from ledgerlens.operators.ordering import page

PAGE_SIZE = 20
_COLUMNS = ["position", "id", "code", "name", "category_name", "relevance", "total"]


def _named(products: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    return products.join(cats, products["category_id"] == cats["_cat_id"], "left").drop("_cat_id")


def browse_products(products: DataFrame, categories: DataFrame, limit: int = PAGE_SIZE,
                    offset: int = 0) -> DataFrame:
    """A page of all active products by name then id, relevance 1.0, with the total."""
    active = products.filter(F.col("active"))
    total = active.agg(F.count(F.lit(1))).scalar()
    paged = page(active.select("id", "code", "name", "category_id"),
                 [F.col("name"), F.col("id")], limit, offset)
    return (_named(paged, categories)
            .withColumn("relevance", F.lit(1.0))
            .withColumn("total", total)
            .select(*_COLUMNS).orderBy("position"))


def search_products(products: DataFrame, categories: DataFrame, term: str | None,
                    limit: int = PAGE_SIZE, offset: int = 0) -> DataFrame:
    """Active products containing the trimmed term, ranked by trigram similarity.

    A null term matches nothing; a blank term browses the catalog.
    """
    if term is None:
        active = products.filter(F.lit(False))
        term = ""
        matches = active
    else:
        term = term.strip()
        if term == "":
            return browse_products(products, categories, limit, offset)
        pattern = contains_pattern(term)
        matches = products.filter(F.col("active") & (
            F.col("name").ilike(pattern) | F.col("code").ilike(pattern)
            | F.col("description").ilike(pattern)))
    t = F.lit(term)
    scored = matches.select(
        "id", "code", "name", "category_id",
        F.greatest(similarity(F.col("name"), t), similarity(F.col("code"), t),
                   similarity(F.col("description"), t)).alias("relevance"))
    total = matches.agg(F.count(F.lit(1))).scalar()
    paged = page(scored, [F.col("relevance").desc(), F.col("name"), F.col("id")], limit, offset)
    return (_named(paged, categories).withColumn("total", total).select(*_COLUMNS)
            .orderBy("position"))
