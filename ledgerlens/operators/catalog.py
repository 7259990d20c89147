"""Catalog reads: filters, stock status, listings, code prefixes and display export.

Categories are a small dimension joined by id; products may be large.  Joins
are left to Spark's size-based choice (with adaptive execution it broadcasts
the categories side once its measured size is under the broadcast threshold),
so no side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import FALLBACK_PREFIX, category_prefix
from ledgerlens.functions.text import DASH, brl_money, contains_pattern, html_escape
from ledgerlens.operators.ordering import number_rows

STATUS_EMPTY, STATUS_CRITICAL, STATUS_WARNING, STATUS_OK = "ZERADO", "CRITICO", "ATENCAO", "OK"


def _active(products: DataFrame) -> DataFrame:
    return products.filter(F.col("active"))


def _with_category(products: DataFrame, categories: DataFrame, **wanted: str) -> DataFrame:
    """Left-join category columns (renamed per ``wanted``: new_name=category_column)."""
    cats = categories.select(F.col("id").alias("_cat_id"),
                             *[F.col(src).alias(dst) for dst, src in wanted.items()])
    return products.join(cats, products["category_id"] == cats["_cat_id"], "left").drop("_cat_id")


def text_match(term: str | None) -> Column:
    """Name or code contains ``term``, case ignored, '%' and '_' as wildcards."""
    if term is None:
        return F.lit(False)
    pattern = contains_pattern(term)
    return F.col("name").ilike(pattern) | F.col("code").ilike(pattern)


def filter_products_by_text(products: DataFrame, term: str | None) -> DataFrame:
    """Active products whose name or code contains ``term`` (not trimmed).

    An empty term keeps every active product; a null term keeps none.
    """
    return _active(products).filter(text_match(term)).select("id", "code", "name")


def filter_products_by_category(products: DataFrame, category_id: int | None) -> DataFrame:
    """Active products of one category; a null category never matches."""
    cond = F.lit(False) if category_id is None else (F.col("category_id") == F.lit(category_id))
    return _active(products).filter(cond).select("id", "code", "name", "category_id")


def stock_status(quantity: Column, minimum: Column) -> Column:
    return (F.when(quantity <= 0, STATUS_EMPTY)
            .when(quantity <= minimum, STATUS_CRITICAL)
            .when(quantity <= minimum * 2, STATUS_WARNING)
            .otherwise(STATUS_OK))


def product_summary(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product (inactive included) with category, stock value and status."""
    joined = _with_category(products, categories, category_name="name", category_color="color")
    return joined.select(
        "id", "code", "name", "category_name", "category_color", "quantity", "min_quantity",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).alias("stock_value"),
        stock_status(F.col("quantity"), F.col("min_quantity")).alias("status"),
        "active")


def stock_gauge(products: DataFrame) -> DataFrame:
    """Fill percent, level and badge of each active product's stock gauge."""
    q, m = F.col("quantity"), F.col("min_quantity")
    fill = F.when(m > 0, F.least(q.cast("double") * 100.0 / (m.cast("double") * 2.0), F.lit(100.0))) \
        .otherwise(F.lit(100.0))
    level = F.when(q <= 0, "bad").when(q <= m, "warn").otherwise("ok")
    badge = F.when(q <= 0, "ZERADO").when(q <= m, "BAIXO")
    return _active(products).select("id", fill.alias("fill_percent"), level.alias("level"),
                                    badge.alias("badge"))


def low_stock_alerts(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products at or below their minimum, numbered by name then id."""
    low = _active(products).filter(F.col("quantity") <= F.col("min_quantity"))
    joined = _with_category(low, categories, category_name="name")
    numbered = number_rows(joined.select("id", "code", "name", "quantity", "min_quantity",
                                         "category_name"),
                           [F.col("name"), F.col("id")])
    return numbered.select("position", "id", "code", "name", "quantity", "min_quantity",
                           "category_name")


def list_products(products: DataFrame, categories: DataFrame, term: str | None = None,
                  category_id: int | None = None, low_only: bool = False) -> DataFrame:
    """Active products with category name and color; optional filters are AND-ed."""
    rows = _active(products)
    if term is not None:
        rows = rows.filter(text_match(term))
    if category_id is not None:
        rows = rows.filter(F.col("category_id") == F.lit(category_id))
    if low_only:
        rows = rows.filter(F.col("quantity") <= F.col("min_quantity"))
    joined = _with_category(rows, categories, category_name="name", category_color="color")
    numbered = number_rows(joined.select("id", "code", "name", "category_name", "category_color",
                                         "quantity", "min_quantity"),
                           [F.col("name"), F.col("id")])
    return numbered.select("position", "id", "code", "name", "category_name", "category_color",
                           "quantity", "min_quantity")


def category_stock_value(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category of the active catalog: products, low-stock products and stock value.

    Products without a known category are reported under a null category.
    Aggregated map-side before the join, so a crowded category costs nothing
    extra.
    """
    active = _active(products)
    value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")
    per = active.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("quantity") <= F.col("min_quantity")).alias("low_stock"),
        F.sum(value).cast("decimal(31,2)").alias("stock_value"))
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("name").alias("category_name"))
    j = per.join(cats, per["category_id"] == cats["_cat_id"], "left")
    known = F.col("_cat_id").isNotNull()
    return (j.groupBy(F.when(known, F.col("category_id")).alias("category_id"),
                      F.when(known, F.col("category_name")).alias("category_name"))
            .agg(F.sum("products").alias("products"), F.sum("low_stock").alias("low_stock"),
                 F.sum("stock_value").cast("decimal(31,2)").alias("stock_value")))


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories numbered in binary order of name, ties by id."""
    numbered = number_rows(categories.select("id", "name", "color"), [F.col("name"), F.col("id")])
    return numbered.select("position", "id", "name", "color")


def category_prefixes(categories: DataFrame) -> DataFrame:
    """Category id, name and the product-code prefix derived from the name."""
    return categories.select("id", "name", category_prefix(F.col("name")).alias("prefix"))


def next_product_codes(categories: DataFrame, products: DataFrame,
                       product_requests: DataFrame) -> DataFrame:
    """Propose PREFIX-nnn codes for insert requests, counting on per category.

    The base of a category is the highest number among active products of
    that category whose code is wholly ``prefix-digits``; requests with no
    (or a zero) category count over all active products with prefix 'PR'.
    The k-th request of a group by seq gets base + k.
    """
    reqs = (product_requests.filter(F.col("op") == "insert")
            .select("seq", "category_id").dropDuplicates(["seq"]))
    group = F.coalesce(F.nullif(F.col("category_id"), F.lit(0)), F.lit(-1))
    prefixes = category_prefixes(categories).select(F.col("id").alias("_cid"), "prefix")
    reqs = (reqs.withColumn("_group", group)
            .join(prefixes, F.col("_group") == F.col("_cid"), "left")
            .withColumn("prefix", F.coalesce(F.col("prefix"), F.lit(FALLBACK_PREFIX)))
            .drop("_cid"))

    # Numbered codes of active products: prefix, number and category group.
    parsed = (_active(products)
              .select(F.coalesce(F.nullif(F.col("category_id"), F.lit(0)), F.lit(-1)).alias("_pgroup"),
                      F.regexp_extract("code", r"\A([A-Z]+)-([0-9]+)\z", 1).alias("_pprefix"),
                      F.regexp_extract("code", r"\A([A-Z]+)-([0-9]+)\z", 2).try_cast("bigint")
                      .alias("_n"))
              .filter(F.col("_pprefix") != ""))
    by_category = parsed.groupBy("_pgroup", "_pprefix").agg(F.max("_n").alias("_base_cat"))
    overall = parsed.groupBy("_pprefix").agg(F.max("_n").alias("_base_all")) \
        .withColumnRenamed("_pprefix", "_aprefix")

    based = (reqs
             .join(by_category, (F.col("_group") == F.col("_pgroup"))
                   & (F.col("prefix") == F.col("_pprefix")) & (F.col("_group") != -1), "left")
             .join(overall, (F.col("prefix") == F.col("_aprefix")) & (F.col("_group") == -1), "left")
             .withColumn("_base", F.coalesce(F.when(F.col("_group") == -1, F.col("_base_all"))
                                             .otherwise(F.col("_base_cat")), F.lit(0))))
    ranked = number_rows(based.select("seq", "category_id", "prefix", "_group", "_base"),
                         [F.col("seq")], "_k", partition_by=["_group"])
    n = F.col("_base") + F.col("_k")
    return ranked.select("seq", "category_id", "prefix",
                         F.concat(F.col("prefix"), F.lit("-"), F.format_string("%03d", n)).alias("code"))


def product_report(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The active catalog as display text: HTML-safe, Brazilian money, dashes."""
    joined = _with_category(_active(products), categories, _cat_name="name")
    location = F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit(DASH)) \
        .otherwise(html_escape(F.col("location")))
    return joined.select(
        "id",
        html_escape(F.col("code")).alias("code_html"),
        html_escape(F.col("name")).alias("name_html"),
        F.coalesce(html_escape(F.col("_cat_name")), F.lit(DASH)).alias("category"),
        location.alias("location"),
        brl_money(F.col("unit_cost")).alias("cost_text"))


def reorder_suggestions(products: DataFrame) -> DataFrame:
    """What to order of each active product at or under its minimum to reach twice the minimum."""
    missing = F.greatest(2 * F.col("min_quantity").cast("long") - F.col("quantity"), F.lit(0))
    low = _active(products).filter(F.col("quantity") <= F.col("min_quantity"))
    return low.select("id", "code", "name", "quantity", "min_quantity", missing.alias("order_quantity"),
                      (missing * F.col("unit_cost")).cast("decimal(31,2)").alias("added_value"))
