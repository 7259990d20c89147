"""Continuous ingestion of archived scrapes and raw JSON request bodies.

Both parses are stateless row transformations, so each micro-batch is
handled by the batch code itself inside ``foreachBatch``; outputs go to
folders keyed by the micro-batch id, which makes a replayed batch overwrite
its own output, and the checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import scrapes
from ledgerlens.sources.payloads import ingest_movement_payloads
from ledgerlens.sources.schemas import API_PAYLOADS, SCRAPE_PAGES


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")


def start_scrape_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Parse pages as they land: samples by date, and one health row per scrape."""
    pages = (spark.readStream.schema(SCRAPE_PAGES).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        samples = scrapes.ingest_scrapes(batch).withColumn("date", F.to_date("ts"))
        samples.write.mode("overwrite").partitionBy("date").parquet(
            f"{out_dir}/samples/batch={batch_id}")
        scrapes.scrape_health(batch).write.mode("overwrite").parquet(
            f"{out_dir}/health/batch={batch_id}")
        batch.unpersist()

    writer = pages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_ingested_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.option("basePath", f"{out_dir}/samples")
            .parquet(f"{out_dir}/samples/batch=*/date=*")
            .select("ts", "metric", "labels", "value"))


def start_payload_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Type movement bodies as they arrive.

    Every typed row goes to ``typed``; malformed bodies and bodies with type
    errors also go to ``quarantine`` with their payload ids; the clean ones go
    to ``requests`` in arrival order, ready for the ledger.
    """
    bodies = (spark.readStream.schema(API_PAYLOADS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = ingest_movement_payloads(batch).persist()
        typed.write.mode("overwrite").parquet(f"{out_dir}/typed/batch={batch_id}")
        bad = F.col("malformed") | (F.size("errors") > 0)
        (typed.filter(bad).join(batch.select("payload_id", "body"), "payload_id")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        (typed.filter(~bad).join(batch.select("payload_id", "received_at"), "payload_id")
         .drop("malformed", "errors")
         .write.mode("overwrite").parquet(f"{out_dir}/requests/batch={batch_id}"))
        typed.unpersist()
        batch.unpersist()

    writer = bodies.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_typed_payloads(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/typed").drop("batch")
