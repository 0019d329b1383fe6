"""Streaming sources over arriving till exports, and a sink that keeps totals by day.

Till exports land as Parquet files in a folder; a streaming query picks up
new files as they arrive.  :func:`replay_arrivals` lays an existing sales
table out as such a landing folder, in ``created_at`` order, so a stream can
be rebuilt or backfilled from history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.config import checkpoint_root
from forecourt.sources.writes import path_exists

FILES_PER_SLICE = 4
FILES_PER_BATCH = 1000
DAY_PART = "day_part"


def replay_arrivals(sales: DataFrame, landing: str, slices: int = 8) -> list[str]:
    """Write ``sales`` into ``landing`` as ``slices`` folders in arrival order
    (NULL last), each of several files, and return those that hold sales."""
    part = F.floor(F.spark_partition_id() / FILES_PER_SLICE).cast("int")
    (sales.repartitionByRange(slices * FILES_PER_SLICE, F.col("created_at").asc_nulls_last())
     .withColumn("slice", part).write.mode("overwrite").partitionBy("slice").parquet(landing))
    folders = [f"{landing.rstrip('/')}/slice={i}" for i in range(slices)]
    return [f for f in folders if path_exists(sales.sparkSession, f)]


def read_arrivals(spark: SparkSession, landing: str, schema: StructType,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``landing`` (recursively), oldest first,
    at most ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing))


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Progress folder of a named streaming query under the shared checkpoint
    folder; a restart with the same name resumes from it."""
    return f"{checkpoint_root(spark).rstrip('/')}/streams/{name}"


def keep_totals(sales_path: str, table_path: str, keys: list[str], day: Column,
                totals: Callable[[DataFrame], DataFrame], total_day: Column) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the table at ``table_path`` equal to
    ``totals`` of all sales seen so far, whatever order they arrive in.

    Sales not seen before (by ``keys``) are added to ``sales_path``, by ``day``.
    The totals of the days in the batch are then computed anew from the sales
    stored there, and replace those days.  Cost follows the days in the batch, not
    the history.  A batch repeated after a stop adds nothing twice and writes the
    same totals.  Copies of a sale must share its day.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(keys).withColumn(DAY_PART, F.date_format(day, "yyyy-MM-dd")).persist()
        try:
            days = [r[0] for r in rows.select(DAY_PART).distinct().collect()]
            if not days:
                return

            def stored() -> DataFrame:
                return spark.read.schema(rows.schema).parquet(sales_path).where(F.col(DAY_PART).isin(days))

            new = rows
            if path_exists(spark, sales_path):
                new = rows.join(stored().select(*keys), keys, "left_anti").select(*rows.columns)
            new.hint("rebalance", DAY_PART).write.mode("append").partitionBy(DAY_PART).parquet(sales_path)
            fresh = totals(stored()).withColumn(DAY_PART, F.date_format(total_day, "yyyy-MM-dd"))
            (fresh.hint("rebalance", DAY_PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(DAY_PART).parquet(table_path))
        finally:
            rows.unpersist()
    return merge


def read_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that a :func:`keep_totals` sink maintains; empty before the first sale."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField(DAY_PART, StringType(), True)])
    return spark.read.schema(stored).parquet(path).drop(DAY_PART)
