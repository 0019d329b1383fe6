"""Writing tables: publish views and tables, upsert, insert-if-absent and
append with fresh keys, on plain Parquet folders.

Parquet folders have no transactions, so every rewrite of a table that the
new content is computed from goes through a staged copy in the session's
shared checkpoint folder: Spark refuses to overwrite a path it is reading, and
a job that dies halfway must not leave the target half-written.  One writer
per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.config import checkpoint_root, scratch_path
from forecourt.functions.calendar import ntz


class DuplicateKeyError(ValueError):
    """A batch names the same key more than once."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name`` for SQL users.

    ``kind="view"`` registers a lazy temporary view (staging models);
    ``kind="table"`` fully replaces the Parquet table at ``path`` and
    registers a view over what was written (marts).
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or not path:
        raise ValueError("kind must be 'view', or 'table' with a path")
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.createOrReplaceTempView(name)
    return written


def _staged_copy(spark: SparkSession, path: str) -> str:
    name = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark).rstrip('/')}/replacement-{name}"


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Finish a :func:`replace_table` that died while it wrote ``path``.  Call this
    before reading a table that is updated from its own rows.

    A table is complete when it has its success mark.  Only an incomplete one is
    written again, from the complete copy, so an old copy is never used."""
    staged = _staged_copy(spark, path)
    if not path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, f"{staged}/_SUCCESS"):
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``, which is computed from that
    same table: the rows are first written to a copy that a retry can find."""
    staged = _staged_copy(spark, path)
    df.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    remove_own_folder(spark, staged)


def assert_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when ``batch`` repeats a key."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same keys; new
    keys are inserted; all other target rows are kept.  A batch repeating a
    key is an error."""
    assert_unique_keys(updates, keys)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add only rows whose keys are not in ``target``; existing rows win."""
    new = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def metric_batch(spark: SparkSession, values: dict[str, str | None], now: dt.datetime) -> DataFrame:
    """A batch of status metrics stamped ``now``."""
    return spark.createDataFrame(
        [(k, v, now) for k, v in values.items()],
        "metric_name string, metric_value string, updated_at timestamp_ntz")


def upsert_metrics(spark: SparkSession, path: str, batch: DataFrame,
                   now: dt.datetime) -> DataFrame:
    """Merge ``(metric_name, metric_value)`` pairs into the metrics table at
    ``path``: every batch name gets its value and ``updated_at = now``, other
    names keep their rows.  Returns the table as written."""
    stamped = batch.select("metric_name", "metric_value",
                           ntz(now).alias("updated_at"))
    finish_replacement(spark, path)
    merged = upsert(spark.read.parquet(path), stamped, ["metric_name"])
    replace_table(spark, merged, path)
    return spark.read.parquet(path)


def fill_defaults(batch: DataFrame, schema: StructType, defaults: dict[str, object],
                  now: dt.datetime, skip: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``batch`` in the shape of ``schema``.  Columns present keep their
    values (NULL included), cast to the declared type with ANSI semantics so a
    value that does not fit fails; omitted columns take their default
    (``"now"`` means the load time) or NULL."""
    unknown = set(batch.columns) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    cols = []
    for field in schema.fields:
        if field.name in skip:
            continue
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = defaults.get(field.name)
            value = ntz(now) if default == "now" else F.lit(default)
            cols.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def append_rows(spark: SparkSession, path: str, batch: DataFrame, schema: StructType,
                key: str, defaults: dict[str, object], now: dt.datetime) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path`` with fresh keys.

    Every new row gets a key above the table's current maximum; keys are
    unique but not dense (``monotonically_increasing_id`` needs no global
    ordering, so no single task numbers the batch).  The prepared rows are
    written to a staged copy first, so a value that fails its cast aborts the
    batch before the table is touched.  Returns the table afterwards.
    """
    if key in batch.columns:
        raise ValueError(f"the batch must not carry {key}; keys are assigned on append")
    current = spark.read.parquet(path).agg(F.max(key)).collect()[0][0]
    base = int(current) if current is not None else 0
    rows = fill_defaults(batch, schema, defaults, now, skip=(key,))
    keyed = rows.select((F.lit(base + 1) + F.monotonically_increasing_id()).cast(
        schema[key].dataType).alias(key), *rows.columns).select(*schema.fieldNames())
    staged = scratch_path(spark, "append")
    keyed.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(path)
    remove_own_folder(spark, staged)
    return spark.read.parquet(path)
