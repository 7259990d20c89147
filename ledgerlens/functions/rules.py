"""Request rules of products, movements and categories as column expressions.

Each rule is a (code, failing-condition) pair.  A row's errors are the codes
of its failing rules in declaration order, built with one ``array_compact``
over ``when`` expressions, so validation is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import full_match

# Units a product may be counted in.
UNITS = ["un", "cx", "rolo", "kg", "lt", "m"]
# Movement kinds: receipt, issue, and adjustment to a counted level.
KINDS = ["entrada", "saida", "ajuste"]

CODE_REGEX = r"[A-Z0-9-]{4,20}"
COLOR_REGEX = r"#[0-9a-fA-F]{6}"
DEFAULT_COLOR = "#6366f1"
DEFAULT_REQUEST_ACTOR = "web"
DEFAULT_UNIT = "un"
DEFAULT_MIN_QUANTITY = 5
MAX_QUANTITY = 999999
MAX_COST = "999999.99"


def _len(col: str) -> Column:
    return F.char_length(F.col(col))


def product_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("code:required", c("code").isNull()),
        ("code:pattern", ~full_match(c("code"), CODE_REGEX)),
        ("name:required", c("name").isNull()),
        ("name:length", (_len("name") < 2) | (_len("name") > 100)),
        ("description:max", _len("description") > 500),
        ("unit:invalid", ~c("unit").isin(UNITS)),
        ("quantity:range", (c("quantity") < 0) | (c("quantity") > MAX_QUANTITY)),
        ("min_quantity:min", c("min_quantity") < 0),
        ("unit_cost:range", (c("unit_cost") < 0) | (c("unit_cost") > F.lit(MAX_COST).cast("decimal(10,2)"))),
        ("location:max", _len("location") > 50),
    ]


def movement_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("product_id:required", c("product_id").isNull()),
        ("kind:required", c("kind").isNull()),
        ("kind:invalid", ~c("kind").isin(KINDS)),
        ("quantity:required", c("quantity").isNull()),
        ("quantity:range", (c("quantity") < 1) | (c("quantity") > MAX_QUANTITY)),
        ("reason:max", _len("reason") > 200),
        ("actor:empty", c("actor") == ""),
        ("actor:max", _len("actor") > 50),
    ]


def category_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("name:required", c("name").isNull()),
        ("name:length", (_len("name") < 2) | (_len("name") > 50)),
        ("color:pattern", ~full_match(c("color"), COLOR_REGEX)),
    ]


def error_list(rules: list[tuple[str, Column]]) -> Column:
    """The codes of the failing rules, in order; a null condition does not fail."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))


def is_valid(rules: list[tuple[str, Column]]) -> Column:
    """True when no rule fails (cheaper than building the error list)."""
    failing = [F.coalesce(cond, F.lit(False)) for _, cond in rules]
    out = failing[0]
    for cond in failing[1:]:
        out = out | cond
    return ~out
