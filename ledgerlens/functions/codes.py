"""Product-code prefixes derived from category names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_accents

# Category names with a fixed code prefix, compared lower-cased and without
# accents.
FIXED_PREFIXES = {
    "informatica": "TI",
    "eletrico": "EL",
    "escritorio": "ES",
    "ferramentas": "FE",
    "limpeza": "LI",
}
FALLBACK_PREFIX = "PR"


def category_prefix(name: Column) -> Column:
    """The code prefix of a category name.

    A fixed name (lower-cased, accents removed or not) gives its fixed prefix.
    Otherwise the first two ASCII letters of the name, upper-cased; accented
    letters are skipped, one letter gives one, none (or a null name) gives 'PR'.
    """
    lowered = F.lower(name)
    plain = strip_accents(lowered)
    fixed = F.create_map(*[x for pair in FIXED_PREFIXES.items() for x in map(F.lit, pair)])
    letters = F.substring(F.regexp_replace(name, "[^A-Za-z]", ""), 1, 2)
    fallback = F.when(F.length(letters) > 0, F.upper(letters)).otherwise(F.lit(FALLBACK_PREFIX))
    return F.coalesce(F.try_element_at(fixed, lowered), F.try_element_at(fixed, plain), fallback)
