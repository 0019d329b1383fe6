"""Pulling raw tables out of the transactional database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas


def scan_jdbc(spark: SparkSession, url: str, table: str, split_col: str, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices of ``split_col``.

    The key range is read first with one aggregate query pushed to the
    database; Spark then issues one range query per slice, each on its own
    task, so no single connection pulls the whole table.  Timestamps without
    zone arrive as ``timestamp_ntz``.  Declared tables come back with their
    declared column types.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}")
              .options(**props).load().collect()[0])
    lo, hi = bounds["lo"], bounds["hi"]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true").options(**props))
    if lo is None:
        df = reader.load()
    else:
        df = (reader.option("partitionColumn", split_col)
              .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
              .option("numPartitions", str(max(1, num_partitions))).load())
    name = table.split(".")[-1].lower()
    declared = schemas.TABLES.get(name)
    if declared is None:
        return df
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[df[lowered[f.name]].cast(f.dataType).alias(f.name)
                       for f in declared.fields if f.name in lowered])
