"""The stock ledger on a stream of movement requests.

Requests may arrive late, out of order and more than once, and the result is
still that of posting all of them in seq order.  The stream's checkpoint keeps
the seqs seen, so a redelivery is dropped however late it comes.  Every
micro-batch then posts its new requests on the balances that the one before it
left.  Where a request arrives after later ones of its product were posted,
those are posted again on the stock that the requests before it left, and their
earlier output is declared void.  What came before a late request stays.

Every table is written to a folder named by the micro-batch, so a micro-batch
replayed after a failure overwrites its own output instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import ledger
from ledgerlens.sources.schemas import MOVEMENT_REQUESTS

BALANCES = "product_id long, last_seq long, balance long"


def low_stock_flags(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted movements that leave their product at or under its minimum."""
    mins = products.select(F.col("id").alias("_pid"), "code", "min_quantity")
    return (accepted.join(mins, accepted["product_id"] == mins["_pid"])
            .filter(F.col("quantity_after") <= F.col("min_quantity"))
            .select(F.col("id").alias("seq"), "product_id", "code", "quantity_after", "min_quantity",
                    "created_at"))


def post_micro_batch(batch: DataFrame, batch_id: int, products: DataFrame, out_dir: str) -> None:
    """Post requests not seen before and write the micro-batch's part of every table.

    ``requests``, ``outcomes``, ``movements``, ``rejected`` and ``alerts`` hold
    rows of requests, ``balances`` the state after the micro-batch, ``late`` the
    first late request of each product that has one, and ``reposted`` the
    requests whose output of earlier micro-batches is void.
    """
    spark = batch.sparkSession

    def written(rows: DataFrame, table: str) -> DataFrame:
        path = f"{out_dir}/{table}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    new = written(batch, "requests")
    before = (spark.read.schema(BALANCES).parquet(f"{out_dir}/balances/batch={batch_id - 1}") if batch_id
              else spark.createDataFrame([], BALANCES))
    late = written(new.join(before, "product_id").groupBy("product_id")
                   .agg(F.min("seq").alias("first_late"), F.max("last_seq").alias("last_seq"))
                   .filter(F.col("first_late") < F.col("last_seq")), "late")
    earliest = late.agg(F.min("first_late")).first()[0]
    again = new.limit(0)
    if earliest is not None:
        earlier = F.col("batch") < batch_id
        # A request posted more than once has its valid outcome in the last micro-batch.
        stock_then = (spark.read.parquet(f"{out_dir}/outcomes").filter(earlier & F.col("quantity_after").isNotNull())
                      .join(late, "product_id").filter(F.col("seq") < F.col("first_late"))
                      .groupBy("product_id").agg(F.max_by("quantity_after", F.struct("seq", "batch")).alias("balance")))
        before = (before.join(late, "product_id", "left_anti")
                  .unionByName(late.join(stock_then, "product_id", "left").select("product_id", "last_seq", "balance")))
        again = (spark.read.parquet(f"{out_dir}/requests").filter(earlier & (F.col("seq") > earliest))
                 .join(late, "product_id").filter(F.col("seq") > F.col("first_late")).select(new.columns))
    new = new.unionByName(written(again, "reposted"))

    balances = before.select(F.col("product_id").alias("id"), "balance")
    stock = products.join(balances, "id", "left").withColumn("quantity", F.coalesce("balance", "quantity"))
    outcomes = written(ledger.ledger_outcomes(stock.select(products.columns), new), "outcomes")
    accepted = written(ledger.accepted_movements(outcomes), "movements")
    written(ledger.rejected_movements_from(outcomes), "rejected")
    written(low_stock_flags(accepted, products), "alerts")

    is_accepted = F.col("outcome") == "accepted"
    after = (outcomes.filter(is_accepted | (F.col("outcome") == ledger.INSUFFICIENT)).groupBy("product_id")
             .agg(F.max("seq").alias("_seq"), F.max_by("quantity_after", F.when(is_accepted, F.col("seq"))).alias("_after")))
    written(before.join(after, "product_id", "full").select(
        "product_id", F.greatest("last_seq", "_seq").alias("last_seq"),
        F.coalesce("_after", "balance").alias("balance")), "balances")


def start_stock_ledger(spark: SparkSession, source_dir: str, products: DataFrame, out_dir: str,
                       checkpoint_dir: str, files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ledger stream over Parquet files landing in ``source_dir``.

    ``read_ledger_output`` reads what it writes to ``out_dir``.
    """
    requests = (spark.readStream.schema(MOVEMENT_REQUESTS)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
                .dropDuplicates(["seq"]))
    writer = (requests.writeStream
              .foreachBatch(lambda batch, batch_id: post_micro_batch(batch, batch_id, products, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_ledger_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The valid rows of ``movements``, ``rejected`` or ``alerts``, without the batch column."""
    rows = spark.read.parquet(f"{out_dir}/{table}")
    key = "id" if table == "movements" else "seq"
    void = (spark.read.parquet(f"{out_dir}/reposted").groupBy(F.col("seq").alias(key))
            .agg(F.max("batch").alias("_valid_from")))
    return (rows.join(void, key, "left")
            .filter(F.col("_valid_from").isNull() | (F.col("batch") >= F.col("_valid_from")))
            .select([c for c in rows.columns if c != "batch"]))
