"""Find personal data, and the words near it that give it away.

Fixed patterns find addresses and numbers.  Corpus co-occurrence then measures
how much a nearby word tells about one of them: of all uses of the word, the
share that stands beside that value.  Words above the disclosure threshold are
spans too, and are generalised or removed wherever a text uses them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import broadcast_if_small
from ledgerlens.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of a value that count as near it.
REACH = 5
#: Share of a word's uses beside one value that discloses it (one bit is left open).
DISCLOSURE = 0.5
#: Least values of the share's lower confidence bound to generalise a word (two bits left open) and to remove it, and the bound's standard errors.
SURE, REMOVAL, ERRORS = 0.25, 0.5, 1.645
#: Greatest chance that a word's surroundings beside a value are an accident.
CHANCE = 0.05
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every address and number, by kind and then place."""
    text, out, at, last = text or "", [], 0, 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            out.append(("email", start, last := found.end()))
        at += 1
    if _DIGIT.search(text):
        out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        out += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _value(text: str, span: tuple[str, int, int]) -> str:
    found = text[span[1] : span[2]]
    return f"{span[0]}:{found.lower() if span[0] == 'email' else found if span[0] == 'ip' else _digits(found)}"


def _near(text: str, span: tuple[str, int, int]) -> list[str]:
    """Words beside a value, from the text just before and after it."""
    before, after = text[max(0, span[1] - 40 * REACH) : span[1]], text[span[2] : span[2] + 40 * REACH]
    return [w.lower() for w in _WORD.findall(before)[-REACH:] + _WORD.findall(after)[:REACH]]


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def sanitised(text: str, spans: list[tuple[str, int, int]], removed: frozenset[str] = frozenset()) -> str:
    """The text with each span replaced by its kind in brackets, or cut if its word is in ``removed``."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            gone = kind == "term" and text[a:b].lower() in removed
            out += [text[at:a], "" if gone else f"[{kind}]"]
        at = max(at, b)
    return "".join(out) + text[at:]


def _uses(docs: DataFrame) -> DataFrame:
    """How often the corpus uses each word, and all words together (the empty term)."""

    def counted(found: Counter[str]) -> pa.RecordBatch:
        terms, uses = [w.lower() for w in found], list(found.values())
        return pa.RecordBatch.from_arrays([pa.array([*terms, ""], pa.string()), pa.array([*uses, sum(uses)], pa.int64())], names=["term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(_WORD.findall(text or ""))
                if len(found) > HELD_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("uses"))


def _lower_bound(share: Column, trials: Column) -> Column:
    """Wilson's lower confidence bound of a share seen in so many trials."""
    spread = ERRORS**2 / trials
    return (share + spread / 2 - ERRORS * F.sqrt(share * (1 - share) / trials + spread / trials / 4)) / (1 + spread)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(term, removed): words that stand beside one personal value in most of their uses.

    Words with firm evidence are to be removed, the others generalised.

    A word used once, beside a value, points to it alone and discloses it; a
    rare word that is also used elsewhere needs more evidence than a frequent
    one, and so does any word beside a value that fills much of the corpus.
    Copies of a passage are one surrounding and count once as evidence.
    """

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                for span in personal_spans(text):
                    near = _near(text, span)
                    place = hashlib.blake2b(" ".join(near).encode(), digest_size=8).digest()
                    out += [(_value(text, span), term, int.from_bytes(place, "little", signed=True)) for term in near]
            values, terms, places = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(terms, pa.string()), pa.array(places, pa.int64())], names=["value", "term", "place"])

    near = docs.select("text").mapInArrow(beside, "value string, term string, place long")
    pairs = near.groupBy("value", "term", "place").agg(F.count("*").alias("n")).groupBy("value", "term").agg(F.count("*").alias("places"), F.sum("n").alias("n"))
    pairs = materialize(pairs, "pairs")
    # the value that a word stands beside most often is the one it can disclose
    best = pairs.groupBy("term").agg(F.max(F.struct("n", "places", "value")).alias("best")).select("term", "best.*")
    used = materialize(_uses(docs).join(best, "term", "left").where("value is not null or term = ''"), "uses")
    total = used.where("term = ''").first()["uses"] if not pairs.isEmpty() else 0
    # few values can hold so much of the corpus
    common = pairs.groupBy("value").agg((F.sum("n") / F.lit(max(total, 1))).alias("part")).where(F.col("part") > CHANCE)
    shares = used.where("value is not null").withColumn("share", F.col("n") / F.greatest("uses", "n")).join(F.broadcast(common), "value", "left")
    bound = _lower_bound(F.col("share"), F.col("places") / F.col("share"))
    meant = F.coalesce(F.pow("part", "places"), F.lit(0.0)) <= CHANCE
    return materialize(shares.where((F.col("share") >= DISCLOSURE) & (bound >= SURE) & meant).select("term", (bound >= REMOVAL).alias("removed")), "terms")


def _marks(terms: DataFrame) -> bytes:
    """A bit for the checksum of every term, with room for few chance hits, to pass over other words."""
    size = 1 << min(32, max(15, (16 * terms.count()).bit_length()))
    at = terms.select((F.crc32(F.col("term").cast("binary")) % size + 1).alias("at"))
    parts = at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros((size >> 15, 4096), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """Find the personal data of every text.

    Returns per row: the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of the pattern spans as written in ``spans``), ``spans``
    (``kind:start:end`` in code points, comma-joined, disclosing words last as
    kind ``term``) and, with ``keep_text``, the sanitised text, null where the
    text is null.  A null text has no spans; repeated rows are judged alike.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("key"))
    disclosed = disclosing_terms(rows)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"].to_pylist(), batch["terms"].to_pylist()):
                spans = personal_spans(text)
                base = written(spans)
                if found:
                    terms = {f["term"] for f in found}
                    spans = spans + [("term", *m.span()) for m in _WORD.finditer(text) if m[0].lower() in terms and not any(a < m.end() and m.start() < b for _, a, b in spans)]
                counts = [sum(s[0] == k for s in spans) for k in KINDS]
                clean = None if text is None or not keep_text else sanitised(text, spans, frozenset(f["term"] for f in found or () if f["removed"]))
                out.append((*counts, hashlib.sha256(base.encode()).hexdigest(), written(spans), clean))
            columns = list(zip(*out)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(c, t) for c, t in zip(columns, types))][: 8 if keep_text else 7], names=names)

    names = [doc_id, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "text"][: 8 if keep_text else 7]
    schema = f"`{doc_id}` {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string" + ", text string" * keep_text
    listed = "array<struct<term:string,removed:boolean>>"
    if disclosed.isEmpty():
        return rows.withColumn("terms", F.lit(None).cast(listed)).mapInArrow(mark, schema)

    marks = docs.sparkSession.sparkContext.broadcast(_marks(disclosed))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marks.value
        last = 8 * len(bits) - 1
        for batch in batches:
            keys, terms = [], []
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                for term in {w.lower() for w in set(_WORD.findall(text or ""))}:
                    at = zlib.crc32(term.encode()) & last
                    if bits[at >> 3] >> (at & 7) & 1:
                        keys.append(key)
                        terms.append(term)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(terms, pa.string())], names=["key", "term"])

    mine = rows.select("key", "text").mapInArrow(used, "key long, term string").join(broadcast_if_small(disclosed, 500_000), "term")
    mine = materialize(mine.groupBy("key").agg(F.collect_set(F.struct("term", "removed")).alias("terms")), "revealed")
    return rows.join(broadcast_if_small(mine, 100_000), "key", "left").mapInArrow(mark, schema)
