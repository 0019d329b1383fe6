"""Load new employees, shifts and loyalty members, refusing rows that break a rule.

The database that these tables come from refuses such rows by itself; Parquet does not, so
the rules are checked here, also those between the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.config import scratch_path
from forecourt.plans.jobs import copy_table
from forecourt.sources import writes


def _too_long(table: str) -> Column:
    """The first text of a row with more characters than its column may have, as a reason."""
    limits = [(column, most) for name, column, most in schemas.PEOPLE_LIMITS if name == table]
    return F.coalesce(*[F.when(F.char_length(column) > most, f"{column} is too long") for column, most in limits], F.lit(None))


def _missing(table: str, key: str) -> Column:
    """A reason for a row without a value that its table must have."""
    needed = [f.name for f in schemas.TABLES[table].fields if not f.nullable and f.name != key]
    return F.coalesce(*[F.when(F.col(c).isNull(), f"{c} is missing") for c in needed], F.lit(None))


def load_staff_and_members(spark: SparkSession, employees: DataFrame, shifts: DataFrame, members: DataFrame,
                           out: str, now: dt.datetime) -> DataFrame:
    """Write ``employees``, ``employee_shifts`` and ``loyalty_customers`` under ``out`` and the
    refused rows, with the reason, under ``<out>/refused``.  A rerun replaces all of them.

    Columns that a batch omits take their defaults.  Refused are rows that lack a needed value
    or have too long a text, shifts of an employee who was not loaded, and members whose
    email a lower ``customer_id`` has.  Shifts without an employee and members without an
    email are fine.

    Returns a row for each row of the batches: ``table_name``, ``row_id``, ``loaded``, and
    ``is_active``, ``points_balance`` and ``tier`` as stored.
    """
    out = out.rstrip("/")

    def load(table: str, batch: DataFrame, broken: Column, beside: DataFrame | None = None,
             on: str | None = None) -> DataFrame:
        key, schema = schemas.KEYS[table], schemas.TABLES[table]
        rows = writes.fill_defaults(batch, schema, schemas.DEFAULTS[table], now)
        if beside is not None:
            rows = rows.join(beside, on, "left")
        reason = F.coalesce(_missing(table, key), _too_long(table), broken)
        judged = copy_table(spark, rows.select(*schema.fieldNames(), reason.alias("reason")), scratch_path(spark, table))
        judged.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{out}/{table}")
        judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/refused/{table}")
        loaded = F.col("reason").isNull()
        stored = [F.when(loaded, F.col(c) if c in schema.fieldNames() else None).cast(kind).alias(c)
                  for c, kind in (("is_active", "boolean"), ("points_balance", "int"), ("tier", "string"))]
        return judged.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), loaded.alias("loaded"), *stored)

    report = load("employees", employees, F.lit(None))
    hired = spark.read.parquet(f"{out}/employees").select("employee_id", F.lit(True).alias("hired")).distinct()
    report = report.unionByName(load(
        "employee_shifts", shifts, F.when(F.col("employee_id").isNotNull() & F.col("hired").isNull(),
                                          "the employee is not known"), hired, "employee_id"))
    first = members.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("first_owner"))
    return report.unionByName(load(
        "loyalty_customers", members, F.when(F.col("customer_id") > F.col("first_owner"), "the email is taken"),
        first, "email"))
