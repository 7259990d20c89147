"""Writing tables, versioned publication and the JSON export of the ledger.

Parquet tables cannot be updated in place, so a batch writes all of its
outputs into a new version folder and publishes that version last by adding a
row to a pointer table.  Readers follow its newest row, so they see either the
previous version or the complete new one, also if a writer stops in between.  All file work goes through Spark
writers and the Hadoop file system of the session, so it works on any shared
storage the cluster names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.schemas import MOVEMENTS

POINTER = "_published"
FILES_PER_DATE = 8


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Persist a DataFrame; partitioned tables go one folder per partition value."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` (a folder under ``root``) the current one; call after all writes."""
    pointer = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))],
                                    "version string, published_at timestamp")
    pointer.coalesce(1).write.mode("append").json(f"{root}/{POINTER}")


def current_version(spark: SparkSession, root: str) -> str | None:
    try:
        row = spark.read.schema("version string, published_at timestamp") \
            .json(f"{root}/{POINTER}").agg(F.max_by("version", "published_at").alias("version")).first()
    except AnalysisException:
        return None
    return row["version"] if row else None


def read_current(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.format(fmt).load(f"{root}/{version}/{table}")


def export_movements_json(movements: DataFrame, path: str) -> None:
    """Write the ledger as JSON lines, one folder per UTC date, null fields kept.

    Dynamic partition overwrite replaces exactly the dates being written, each
    one swapped in as a whole, and leaves other dates of an earlier export alone.
    A busy date is written by several tasks.
    """
    out = movements.withColumn("date", F.to_date("created_at"))
    (out.repartition("date", F.pmod(F.xxhash64("id"), F.lit(FILES_PER_DATE))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .partitionBy("date").json(path))


def read_movements_export(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(MOVEMENTS.fields + [T.StructField("date", T.DateType(), True)])
    return spark.read.schema(schema).json(path)


def export_summary(exported: DataFrame) -> DataFrame:
    """Per exported date: rows and rows with a null reason."""
    return exported.groupBy("date").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("reason").isNull()).alias("null_reasons"))
