"""Structured Streaming versions of the feature job and its running reports.

Sales lines arrive as Parquet files in a folder (or one file); the product
and customer tables are static.  Every query keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off without
losing or repeating a batch: file sinks are exactly-once through their
commit log, and table sinks written from ``foreachBatch`` are replaced
whole from the stateful result of that batch, so a retried batch writes
the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift.operators import reports as R
from pricelift.operators.cleaning import clean_customers, clean_products, clean_sales
from pricelift.operators.features import features_from_clean
from pricelift.sources import tables

# Lines loaded more than this many days after the midnight that ends their
# order day are late for the daily revenue report.
GRACE_DAYS = 30


def sales_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None,
                 spread_to: int | None = None) -> DataFrame:
    """Raw sales lines as a stream, missing-value tokens as nulls.  ``path`` is
    a folder that receives Parquet files, or a single file (then read as one batch).
    A backlog is one batch unless ``files_per_batch`` limits it.

    ``spread_to`` round-robins every micro-batch over that many partitions,
    for feeds whose files are single blocks (one task per file otherwise);
    the spread rows are an observed metric of each batch's progress, which
    also keeps the cleaning filters after the exchange."""
    import os
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet") and "://" not in path and os.path.isfile(path):
        # The file source watches folders or glob patterns; a pattern naming
        # exactly this file reads it as one batch.
        path = path + "*"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(path)
    if spread_to:
        stream = stream.repartition(spread_to).observe(
            "stream_spread_rows", F.count(F.lit(1)).alias("rows"))
    return tables.read_raw(stream)


def feature_stream(stream: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each arriving line cleaned, joined to the static dimensions and derived,
    exactly as in the batch feature job."""
    return features_from_clean(clean_sales(stream), clean_products(products),
                               clean_customers(customers))


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def append_features(stream_features: DataFrame, out: str, checkpoint: str) -> None:
    """Append each batch of feature rows to a Parquet table (exactly once)."""
    _run(stream_features.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", out))


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_revenue_by(stream_features: DataFrame, key: str, out: str, checkpoint: str) -> None:
    """Totals per key over every line so far, replaced after each batch."""
    totals = stream_features.groupBy(key).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    _run(totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_table(out)))


def running_kpis(stream_features: DataFrame, out: str, checkpoint: str) -> None:
    """The seven headline metrics over every line so far, replaced after each batch."""
    wide = stream_features.agg(*R.kpi_aggregates(stream_features))

    def write(batch: DataFrame, batch_id: int) -> None:
        R.kpi_table(batch).write.mode("overwrite").parquet(out)

    _run(wide.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write))


def late_flag(grace_days: int = GRACE_DAYS):
    close_at = F.to_timestamp(F.date_add(F.col("order_date"), grace_days + 1))
    return F.col("loaded_at") > close_at


OPEN_DAYS = "order_date date, lines long, revenue double, clock timestamp, batch long"
DAYS = "order_date date, lines long, revenue double, batch long"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows in a partition of its own, which a repeated batch replaces."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def close_days(batch: DataFrame, batch_id: int, out: str, late_out: str, grace_days: int = GRACE_DAYS) -> None:
    """Take one batch of feature rows into the daily revenue tables.

    Late lines go to ``late_out``. The others are added to their days in ``<out>_open``,
    which also holds the load clock (the latest loaded_at so far). Days whose grace period
    the clock has passed move to ``<out>_closed``, each once. Every table has a partition per
    batch, and a batch reads the open days that the one before it left, never earlier lines."""
    spark = batch.sparkSession
    dated = batch.where("order_date IS NOT NULL").withColumn("is_late", late_flag(grace_days)).persist()
    _write_batch(dated.where("is_late").drop("is_late"), late_out, batch_id)
    before = tables.read_log(spark, f"{out}_open", OPEN_DAYS).where(F.col("batch") < batch_id)
    before = before.where(F.col("batch") == F.lit(before.agg(F.max("batch")).first()[0]))
    added = dated.select("order_date", F.when(~F.col("is_late"), 1).otherwise(0).alias("lines"),
                         F.when(~F.col("is_late"), F.col("revenue")).otherwise(0.0).alias("revenue"),
                         F.col("loaded_at").cast("timestamp").alias("clock"))
    # The row without a date keeps the clock where no day is open.
    days = (added.unionByName(before.drop("batch")).groupBy("order_date")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.max("clock").alias("clock")).persist())
    clock = days.agg(F.max("clock")).first()[0]
    # A day that only has late lines closes without any, unless it has closed before.
    known = tables.read_log(spark, f"{out}_closed", DAYS).where(F.col("batch") < batch_id).select("order_date")
    dated_days = days.where("order_date IS NOT NULL").drop("clock")
    counted = dated_days.where("lines > 0").unionByName(dated_days.where("lines = 0").join(known, "order_date", "left_anti"))
    closes = F.to_timestamp(F.date_add(F.col("order_date"), grace_days + 1))
    passed = F.coalesce(closes < F.lit(clock), F.lit(False))
    _write_batch(counted.where(passed), f"{out}_closed", batch_id)
    mark = spark.createDataFrame([(None, 0, 0.0, clock)], OPEN_DAYS.removesuffix(", batch long"))
    _write_batch(counted.where(~passed).withColumn("clock", F.lit(clock)).unionByName(mark).coalesce(1),
                 f"{out}_open", batch_id)
    days.unpersist()
    dated.unpersist()


def daily_revenue_so_far(spark: SparkSession, out: str, late_out: str) -> DataFrame:
    """One row per order date: on-time lines and revenue of closed and open days, and the late lines.

    A line that arrives out of order, after its day has closed, adds a second row to the
    closed days; both count here."""
    closed = tables.read_log(spark, f"{out}_closed", DAYS).drop("batch")
    left = tables.read_log(spark, f"{out}_open", OPEN_DAYS)
    left = left.where(F.col("batch") == F.lit(left.agg(F.max("batch")).first()[0])).where("order_date IS NOT NULL")
    late = tables.read_log(spark, late_out, "order_date date")
    none = F.lit(0).cast("long")
    return (closed.unionByName(left.drop("clock", "batch")).withColumn("late_lines", none)
            .unionByName(late.select("order_date", none.alias("lines"), F.lit(0.0).alias("revenue"),
                                     F.lit(1).cast("long").alias("late_lines")))
            .groupBy("order_date").agg(*(F.sum(c).alias(c) for c in ("lines", "revenue", "late_lines"))))


def daily_revenue(stream_features: DataFrame, out: str, late_out: str, checkpoint: str,
                  grace_days: int = GRACE_DAYS) -> None:
    """Daily on-time lines and revenue plus late-line counts by order date, in one pass over the stream.

    A day is emitted once, when it closes (see :func:`close_days`); a watermark would drop
    lines that share the latest load time. ``out`` is the whole report once no more lines are available."""
    _run(stream_features.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: close_days(batch, batch_id, out, late_out, grace_days)))
    tables.write_parquet(daily_revenue_so_far(stream_features.sparkSession, out, late_out), out)


def deduplicated_lines(clean_stream: DataFrame, out: str, checkpoint: str,
                       watermark_delay: str | None = None) -> None:
    """Write each (order_id, line_no) once.

    Without a delay the state keeps one entry per line ever seen (held in
    the RocksDB state store), which is exact whatever the arrival order.
    With ``watermark_delay`` repeats are only recognised within that delay
    of loaded_at, and state stays bounded."""
    keys = ["order_id", "line_no"]
    if watermark_delay:
        deduped = clean_stream.withWatermark("loaded_at", watermark_delay) \
            .dropDuplicatesWithinWatermark(keys)
    else:
        deduped = clean_stream.dropDuplicates(keys)
    _run(deduped.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", out))
