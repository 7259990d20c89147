"""Column expressions for text: patterns, escaping, trimming and display formats."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the HTML escape replaces, ampersand first so that the other
# entities are not escaped twice.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                 ("'", "&#x27;"), ("/", "&#x2F;")]

DASH = "—"  # shown for a missing value

# Any white space, including tab, newline and no-break space, for trimming.
_WS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"


def html_escape(col: Column) -> Column:
    out = col
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def trim_all_whitespace(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (Spark's trim keeps tabs)."""
    return F.regexp_replace(col, rf"\A{_WS}+|{_WS}+\z", "")


def brl_money(col: Column) -> Column:
    """Money as Brazilian text: 'R$ 1.234,50'."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(col, 2), ",.", ".,"))


def like_pattern_from_term(term: str) -> str:
    """A term used as a LIKE pattern: '%' and '_' stay wildcards.

    A backslash escapes the next character; one before an ordinary character is
    dropped, since it would only make that character literal, which it already is.
    """
    return re.sub(r"(\\[%_\\])|\\", r"\1", term)


def contains_pattern(term: str) -> str:
    return "%" + like_pattern_from_term(term) + "%"


def full_match(col: Column, regex: str) -> Column:
    """True when the whole value matches (a trailing newline does not pass)."""
    return col.rlike(r"\A(?:" + regex + r")\z")


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base ASCII letter.

    Built from the Unicode canonical decomposition: a letter that decomposes
    to an ASCII letter, with or without combining marks, maps to that letter.
    All such letters lie below U+3000.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = decomposed[0]
        if (decomposed != ch and base.isascii() and base.isalpha()
                and all(unicodedata.combining(c) for c in decomposed[1:])):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def strip_accents(col: Column) -> Column:
    """Canonical decomposition with combining marks dropped, for Latin text."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _UNACCENTED), r"\p{M}+", "")


def leading_integer(col: Column) -> Column:
    """Lenient integer parse: the leading optional sign and digits, else null."""
    digits = F.regexp_extract(trim_all_whitespace(col), r"\A([+-]?[0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def leading_decimal(col: Column) -> Column:
    """Lenient number parse: the leading decimal number, else null."""
    digits = F.regexp_extract(trim_all_whitespace(col),
                              r"\A([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))", 1)
    return F.nullif(digits, F.lit("")).try_cast("double")
