"""Reading stored and incoming tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import BATCHES, TABLES


class SchemaMismatch(ValueError):
    """A table's files lack a declared column or store it with another type."""


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True)
                             for f in dt.fields])
    return dt


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != _strip_nullability(field.dataType):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one table under ``location`` with its declared schema.

    The file footers are checked against the declaration first (a metadata-only
    step), so a missing or mistyped column fails here instead of reading as nulls.
    The data itself is scanned with the declared schema, which keeps column
    pruning and filter pushdown into the Parquet reader.
    """
    # Stored times are UTC instants and every date, hour and display format is
    # a UTC one, so the session clock is pinned to UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    declared = (TABLES | BATCHES)[table]
    path = table_path(location, table)
    check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, location: str, tables=None) -> dict[str, DataFrame]:
    """Read several tables; also registers each as a temporary view of its name."""
    frames = {}
    for name in tables or TABLES:
        df = read_table(spark, location, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def load_tables(spark: SparkSession, location: str, tables=None) -> DataFrame:
    """Read every table with its declared schema and count the rows loaded.

    One row per table: ``table_name`` and ``rows`` (repeated rows included).
    Each table is also registered as a temporary view for later jobs.  The
    counts are one aggregate per table, united into a small result.
    """
    frames = read_tables(spark, location, tables)
    counts = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), F.col("rows"))
              for name, df in frames.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# Stored tables of the source database and their column names here:
# source table -> (table here, {source column: column here}).
SOURCE_TABLES = {
    "categorias": ("categories", {"id": "id", "nome": "name", "cor": "color",
                                  "criado_em": "created_at", "atualizado_em": "updated_at"}),
    "produtos": ("products", {"id": "id", "codigo": "code", "nome": "name", "descricao": "description",
                              "categoria_id": "category_id", "unidade": "unit", "quantidade": "quantity",
                              "qtd_minima": "min_quantity", "preco_custo": "unit_cost",
                              "localizacao": "location", "ativo": "active", "criado_em": "created_at",
                              "atualizado_em": "updated_at"}),
    "movimentos": ("movements", {"id": "id", "produto_id": "product_id", "tipo": "kind",
                                 "quantidade": "quantity", "quantidade_anterior": "quantity_before",
                                 "quantidade_nova": "quantity_after", "motivo": "reason",
                                 "responsavel": "actor", "criado_em": "created_at"}),
    "audit_log": ("audit_log", {"id": "id", "table_name": "table_name", "record_id": "record_id",
                                "action": "action", "old_data": "old_data", "new_data": "new_data",
                                "usuario": "actor", "ip_address": "ip_address",
                                "user_agent": "user_agent", "criado_em": "created_at"}),
}


def rename_source_columns(df: DataFrame, source_table: str) -> DataFrame:
    """A source-database table with this library's table and column names and types.

    Renaming happens once, at the scan; JSON images and INET addresses arrive
    as text.
    """
    target, columns = SOURCE_TABLES[source_table]
    declared = TABLES[target]
    return df.select(*[F.col(src).cast(declared[dst].dataType).alias(dst)
                       for src, dst in columns.items()])


def read_jdbc_table(spark: SparkSession, url: str, source_table: str, properties: dict,
                    partitions: int = 64) -> DataFrame:
    """Read a source-database table over JDBC, split into id ranges read in parallel.

    The id bounds come from one small query; rows outside them are still read
    by the first and last range, so nothing is lost if ids grow meanwhile.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {source_table}) AS id_bounds",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, source_table, properties=properties)
    else:
        df = spark.read.jdbc(url, source_table, column="id", lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                             properties=properties)
    return rename_source_columns(df, source_table)
