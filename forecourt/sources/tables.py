"""Reading raw tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _describe(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def scan_source(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared column types.

    The stored schema (taken from the Parquet footers, no data is read) must
    hold every declared column with exactly the declared type; extra stored
    columns are ignored.  The scan itself uses the declared schema, so Spark
    prunes columns and pushes filters into the Parquet reader.
    """
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.TABLES)}")
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    if validate:
        stored = _describe(spark.read.parquet(path).schema)
        problems = []
        for column, dtype in _describe(declared).items():
            if column not in stored:
                problems.append(f"missing column {column}")
            elif stored[column] != dtype:
                problems.append(f"{column}: stored {stored[column]}, declared {dtype}")
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Scan several raw tables at once."""
    return {n: scan_source(spark, root, n) for n in names}
