"""Typed requests from raw JSON request bodies.

Bodies are parsed once into Spark's semi-structured ``variant`` type, so a
field that is absent (SQL null) is told apart from one that is explicitly
``null`` (a variant null), and each value's JSON type is known.  Bodies that
are not one JSON object are flagged ``malformed`` and carry no fields, which
lets a pipeline quarantine them with their payload ids.  Unknown keys are
simply never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_REQUEST_ACTOR
from ledgerlens.functions.text import trim_all_whitespace

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


class _Field:
    """One JSON key of a body: its variant value, presence and type."""

    def __init__(self, body: Column, key: str):
        self.value = F.try_variant_get(body, f"$.{key}", "variant")
        self.present = self.value.isNotNull()
        self.is_null = F.coalesce(F.is_variant_null(self.value), F.lit(False))
        self.type = F.schema_of_variant(self.value)

    def text(self) -> Column:
        """The value if it is a JSON string, else null."""
        return F.when(self.type == "STRING", F.try_variant_get(self.value, "$", "string"))

    def integer(self, sql_type: str) -> Column:
        """A JSON number without fractional part, or a string of optional '-' and digits."""
        as_dec = F.try_variant_get(self.value, "$", "decimal(38,10)")
        numeric = (self.type.isin(_INTEGRAL) | self.type.startswith("DECIMAL")
                   | (self.type == "DOUBLE"))
        whole = numeric & (as_dec == F.floor(as_dec))
        from_number = F.when(whole, F.try_variant_get(self.value, "$", sql_type))
        raw = self.text()
        from_text = F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(sql_type))
        return F.coalesce(from_number, from_text)

    def money(self) -> Column:
        """A JSON number, or a numeric string with at most two decimals, as decimal(10,2)."""
        numeric = (self.type.isin(_INTEGRAL) | self.type.startswith("DECIMAL")
                   | (self.type == "DOUBLE"))
        as_dec = F.try_variant_get(self.value, "$", "decimal(38,10)")
        two_places = as_dec == F.round(as_dec, 2)
        from_number = F.when(numeric & two_places, as_dec.try_cast("decimal(10,2)"))
        raw = self.text()
        from_text = F.when(raw.rlike(r"\A-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"),
                           raw.try_cast("decimal(10,2)"))
        return F.coalesce(from_number, from_text)


def _is_one_value(text: Column) -> Column:
    """True when nothing follows the JSON value, which the parser alone would let pass.

    Only a single value can stand both as the one item of a list and as a field's value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return listed.isNotNull() & field.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _parse(payloads: DataFrame, entity: str) -> tuple[DataFrame, Column, Column]:
    rows = payloads.filter(F.col("entity") == entity)
    # the last value of a repeated key wins
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = trim_all_whitespace(F.col("body"))
    rows = rows.withColumn("_body", F.try_parse_json(text))
    obj = F.coalesce(F.schema_of_variant(F.col("_body")).startswith("OBJECT"), F.lit(False)) & _is_one_value(text)
    return rows, F.col("_body"), obj


def _typed(rows: DataFrame, ok: Column, fields: list[tuple[str, Column, Column]],
           leading: list[str]) -> DataFrame:
    """fields: (output name, value, error code or null)."""
    errors = F.array_compact(F.array(*[err for _, _, err in fields]))
    return rows.select(
        *leading, (~ok).alias("malformed"),
        *[F.when(ok, val).alias(name) for name, val, _ in fields],
        F.when(ok, errors).otherwise(F.array().cast("array<string>")).alias("errors"))


def _check(name: str, f: _Field, value: Column, null_error: bool) -> tuple[str, Column, Column]:
    bad_type = f.present & ~f.is_null & value.isNull()
    err = F.when(bad_type, F.lit(f"{name}:type"))
    if null_error:
        err = F.when(f.is_null, F.lit(f"{name}:null")).otherwise(err)
    return name, value, err


def ingest_movement_payloads(api_payloads: DataFrame) -> DataFrame:
    """Movement bodies as typed requests, with malformed bodies flagged.

    Integers come from JSON numbers without fraction or digit strings; text
    fields must be JSON strings.  An explicit null is an error except for the
    reason; an absent actor becomes 'web'.
    """
    rows, body, ok = _parse(api_payloads, "movement")
    pid, kind, qty = _Field(body, "produto_id"), _Field(body, "tipo"), _Field(body, "quantidade")
    reason, actor = _Field(body, "motivo"), _Field(body, "responsavel")
    actor_value = F.when(~actor.present, F.lit(DEFAULT_REQUEST_ACTOR)).otherwise(actor.text())
    fields = [
        _check("product_id", pid, pid.integer("bigint"), True),
        _check("kind", kind, kind.text(), True),
        _check("quantity", qty, qty.integer("int"), True),
        _check("reason", reason, reason.text(), False),
        _check("actor", actor, actor_value, True),
    ]
    return _typed(rows, ok, fields, ["payload_id"])


def ingest_product_payloads(api_payloads: DataFrame) -> DataFrame:
    """Product bodies as typed requests; explicit nulls are allowed, wrong types are errors."""
    rows, body, ok = _parse(api_payloads, "product")
    spec = [("code", "codigo", "text"), ("name", "nome", "text"),
            ("description", "descricao", "text"), ("category_id", "categoria_id", "bigint"),
            ("unit", "unidade", "text"), ("quantity", "quantidade", "int"),
            ("min_quantity", "qtd_minima", "int"), ("unit_cost", "preco_custo", "money"),
            ("location", "localizacao", "text")]
    fields = []
    for name, key, kind in spec:
        f = _Field(body, key)
        value = f.text() if kind == "text" else f.money() if kind == "money" else f.integer(kind)
        fields.append(_check(name, f, value, False))
    return _typed(rows, ok, fields, ["payload_id"])


def ingest_category_payloads(api_payloads: DataFrame) -> DataFrame:
    """Category bodies as typed requests: name and color must be JSON strings."""
    rows, body, ok = _parse(api_payloads, "category")
    fields = [_check("name", _Field(body, "nome"), _Field(body, "nome").text(), False),
              _check("color", _Field(body, "cor"), _Field(body, "cor").text(), False)]
    return _typed(rows, ok, fields, ["payload_id"])


def payload_movement_requests(api_payloads: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Well-formed movement bodies without type errors, as ledger requests.

    Arrival order (received_at, then payload_id) replaces a sequence number.
    ``typed`` holds the parsed bodies where they are at hand.
    """
    typed = ingest_movement_payloads(api_payloads) if typed is None else typed
    typed = typed.filter(~F.col("malformed") & (F.size("errors") == 0))
    times = api_payloads.select(F.col("payload_id").alias("_p"), "received_at")
    return (typed.join(times, typed["payload_id"] == times["_p"]).drop("_p", "malformed", "errors"))
