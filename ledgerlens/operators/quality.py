"""Data quality: request validation, defaults, stored-table rules, keys and cleansing.

Every check is a projection or an aggregate with map-side combining; rule
counts for a table come from one pass with one ``count_if`` per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import (COLOR_REGEX, CODE_REGEX, DEFAULT_MIN_QUANTITY,
                                        DEFAULT_REQUEST_ACTOR, DEFAULT_UNIT, KINDS, UNITS,
                                        category_rules, error_list, movement_rules,
                                        product_rules)
from ledgerlens.functions.text import full_match, trim_all_whitespace
from ledgerlens.operators.ledger import distinct_requests

# Actions an audit record may carry.
AUDIT_ACTIONS = ["INSERT", "UPDATE", "DELETE"]
MAX_TEXT = 500


def _validated(rows: DataFrame, rules) -> DataFrame:
    errors = error_list(rules)
    return rows.select("seq", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def validate_products(product_requests: DataFrame) -> DataFrame:
    """Every broken request rule of each product request, as field:rule codes."""
    return _validated(distinct_requests(product_requests), product_rules())


def validate_movements(movement_requests: DataFrame) -> DataFrame:
    """Every broken request rule of each movement request."""
    return _validated(distinct_requests(movement_requests), movement_rules())


def validate_categories(category_requests: DataFrame) -> DataFrame:
    """Every broken request rule of each category request."""
    return _validated(category_requests, category_rules())


def product_defaults(rows: DataFrame) -> dict[str, Column]:
    """Stored values of product request fields: defaults filled, zero and empty made missing."""
    c = F.col
    return {
        "unit": F.coalesce(c("unit"), F.lit(DEFAULT_UNIT)),
        "quantity": F.coalesce(c("quantity"), F.lit(0)),
        "min_quantity": F.when(c("min_quantity").isNull() | (c("min_quantity") == 0),
                               F.lit(DEFAULT_MIN_QUANTITY)).otherwise(c("min_quantity")),
        "unit_cost": F.coalesce(c("unit_cost"), F.lit(0).cast("decimal(10,2)")),
        "category_id": F.nullif(c("category_id"), F.lit(0).cast("bigint")),
        "description": F.nullif(c("description"), F.lit("")),
        "location": F.nullif(c("location"), F.lit("")),
    }


def apply_defaults_products(product_requests: DataFrame) -> DataFrame:
    """Product requests with defaults filled as the catalog stores them."""
    d = product_defaults(product_requests)
    return distinct_requests(product_requests).select(
        "seq", *[d[k].alias(k) for k in ["unit", "quantity", "min_quantity", "unit_cost",
                                         "category_id", "description", "location"]])


def apply_defaults_movements(movement_requests: DataFrame) -> DataFrame:
    """Movement requests with the default actor and empty reasons made missing."""
    return distinct_requests(movement_requests).select(
        "seq", F.coalesce(F.col("actor"), F.lit(DEFAULT_REQUEST_ACTOR)).alias("actor"),
        F.nullif(F.col("reason"), F.lit("")).alias("reason"))


def _len(c: str) -> Column:
    return F.char_length(F.col(c))


def _rule_counts(table: DataFrame, table_name: str, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = table.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"'{table_name}' AS table_name",
                             f"stack({len(rules)}, {stack}) AS (rule, rows)")


def check_constraints(categories: DataFrame, products: DataFrame, movements: DataFrame,
                      audit_log: DataFrame) -> DataFrame:
    """Rows breaking each stored-table rule; every rule has a row, 0 when none break it."""
    c = F.col
    parts = [
        _rule_counts(categories, "categories", [
            ("name_length", _len("name") > 50),
            ("color_format", ~full_match(c("color"), COLOR_REGEX))]),
        _rule_counts(products, "products", [
            ("code_format", ~full_match(c("code"), CODE_REGEX)),
            ("name_length", _len("name") > 100),
            ("location_length", _len("location") > 60),
            ("unit_list", ~c("unit").isin(UNITS)),
            ("quantity_nonnegative", c("quantity") < 0),
            ("min_quantity_nonnegative", c("min_quantity") < 0),
            ("unit_cost_nonnegative", c("unit_cost") < 0)]),
        _rule_counts(movements, "movements", [
            ("kind_list", ~c("kind").isin(KINDS)),
            ("quantity_positive", c("quantity") <= 0),
            ("quantity_before_nonnegative", c("quantity_before") < 0),
            ("quantity_after_nonnegative", c("quantity_after") < 0),
            ("reason_length", _len("reason") > 200),
            ("actor_length", _len("actor") > 80)]),
        _rule_counts(audit_log, "audit_log", [
            ("action_list", ~c("action").isin(AUDIT_ACTIONS)),
            ("table_name_length", _len("table_name") > 50),
            ("actor_length", _len("actor") > 80)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    return (df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit("duplicate").alias("check"), F.lit(f"{table}.{column}").alias("column"),
                    F.col("_v").cast("string").alias("value"), "rows"))


def _orphans(df: DataFrame, column: str, table: str, parent: DataFrame, parent_col: str,
             parent_table: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("_k"))
    refs = df.filter(F.col(column).isNotNull())
    missing = refs.join(keys, refs[column] == keys["_k"], "left_anti")
    return (missing.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("orphan").alias("check"), F.lit(f"{table}.{column}").alias("column"),
                    F.col("_v").cast("string").alias("value"), "rows"))


def check_keys(categories: DataFrame, products: DataFrame, movements: DataFrame) -> DataFrame:
    """Duplicate primary or unique keys and foreign keys that point nowhere."""
    parts = [
        _duplicates(categories, "categories", "id"),
        _duplicates(categories, "categories", "name"),
        _duplicates(products, "products", "id"),
        _duplicates(products, "products", "code"),
        _duplicates(movements, "movements", "id"),
        _orphans(products, "category_id", "products", categories, "id", "categories"),
        _orphans(movements, "product_id", "movements", products, "id", "products"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleanse_text(col: Column) -> Column:
    return F.substring(trim_all_whitespace(F.coalesce(col, F.lit(""))), 1, MAX_TEXT)


def cleanse_code(col: Column) -> Column:
    return F.regexp_replace(F.upper(F.coalesce(col, F.lit(""))), "[^A-Z0-9-]", "")


def cleanse_records(product_requests: DataFrame) -> DataFrame:
    """Product requests cleaned as a lenient import does: codes, trimmed text, zeros."""
    return distinct_requests(product_requests).select(
        "seq", cleanse_code(F.col("code")).alias("code"),
        cleanse_text(F.col("name")).alias("name"),
        cleanse_text(F.col("description")).alias("description"),
        cleanse_text(F.col("location")).alias("location"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.col("min_quantity"), F.lit(0)).alias("min_quantity"),
        F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(10,2)")).alias("unit_cost"))
