"""Streaming lake ingest and the arrival-hour quality monitor.

Lake ingest appends arriving pump sales to the month-partitioned lake (days
nested under months, as in :mod:`forecourt.sources.lake`) exactly once.  Each
micro-batch keeps one row per ``sale_id`` and anti-joins it against the
``sale_id`` values already stored in the days the batch touches (partition
pruning limits the read to those days).  That makes a
replayed batch, or a copy of a sale arriving later, add nothing, so the lake
converges to one row per sale however often the query is stopped and
restarted.

The quality monitor counts, per hour of arrival, the incoming pump sales and
those that are refunds, stamped after they arrived, or of an unknown grade.
Arrived sales are stored once each, and the hours of the days a batch touches are
counted anew from them, so late files and late copies count correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt import schemas
from forecourt.functions.text import clean_code
from forecourt.operators.quality import ACCEPTED_FUEL_TYPES
from forecourt.sources.lake import LAKE_COLUMNS, PARTITIONS, day_of, month_of
from forecourt.sources.writes import path_exists
from forecourt.streaming.arrivals import FILES_PER_BATCH, keep_totals, read_arrivals, read_totals, stream_checkpoint

INGEST_COLUMNS = ["sale_id", *LAKE_COLUMNS]
INGEST_SCHEMA = StructType([StructField("sale_id", LongType(), True),
                            *schemas.LAKE_FUEL_SALES.fields,
                            StructField("txn_day", StringType(), True)])


def _append_new_sales(lake_path: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ts = F.col("transaction_date")
        kept = (batch.dropDuplicates(["sale_id"])
                .select(*INGEST_COLUMNS, month_of(ts).alias("txn_month"), day_of(ts).alias("txn_day")).persist())
        try:
            rows, days = kept, [r["txn_day"] for r in kept.select("txn_day").distinct().collect()]
            if not days:
                return
            if path_exists(spark, lake_path):
                stored = (spark.read.schema(INGEST_SCHEMA).parquet(lake_path)
                          .where(F.col("txn_day").isin(days)).select("sale_id"))
                rows = rows.join(stored, "sale_id", "left_anti")
            rows.hint("rebalance", "txn_day").write.mode("append").partitionBy(*PARTITIONS).parquet(lake_path)
        finally:
            kept.unpersist()
    return append


def streaming_lake_ingest(spark: SparkSession, landing: str, lake_path: str,
                          name: str = "lake-ingest", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append everything that has landed to the lake, exactly once per sale,
    and return the lake read back."""
    stream = read_arrivals(spark, landing, schemas.FUEL_SALES, files_per_batch)
    query = (stream.writeStream
             .option("checkpointLocation", stream_checkpoint(spark, name))
             .foreachBatch(_append_new_sales(lake_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(INGEST_SCHEMA).parquet(lake_path).select(*INGEST_COLUMNS, "txn_month")


def quality_counts(fuel: DataFrame) -> DataFrame:
    """Per arrival hour (``created_at`` truncated), arrivals and the refunds,
    sales stamped after arrival and unknown grades among them."""
    grade = clean_code("fuel_type")
    return (fuel.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz")
                         .alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("arrived"),
                 F.count_if(F.col("total_amount") < 0).alias("negative_amount"),
                 F.count_if(F.col("transaction_date") > F.col("created_at")).alias("future_dated"),
                 F.count_if(grade.isNull() | ~grade.isin(ACCEPTED_FUEL_TYPES)).alias("unknown_grade")))


def streaming_quality_monitor(spark: SparkSession, landing: str, table_path: str,
                              name: str = "quality-monitor", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the arrival-hour monitor over everything that has landed, merging
    updated hours into ``table_path``; returns the table."""
    stream = read_arrivals(spark, landing, schemas.FUEL_SALES, files_per_batch)
    arrived = stream.where(F.col("created_at").isNotNull())
    sink = keep_totals(f"{table_path.rstrip('/')}_sales", table_path, ["sale_id"], F.col("created_at"),
                       quality_counts, F.col("arrival_hour"))
    query = (arrived.writeStream.option("checkpointLocation", stream_checkpoint(spark, name))
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_totals(spark, table_path, quality_counts(arrived).schema)
