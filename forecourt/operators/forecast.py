"""Demand-model fitting and daily revenue forecasts.

The demand model behind the synthetic data says a day's revenue moves with a
seasonal sine, weekends and holidays.  Both operators fit

    revenue = intercept + seasonal * sin((day_of_year - 80) * 2*pi / 365)
              + weekend * [Sat/Sun] + holiday * [holiday]

by ordinary least squares.  Spark aggregates the normal-equation sums
(X'X, X'y: fourteen numbers) per group with partial aggregation, so the
daily rows never leave their tasks; only one row per group reaches a small
pandas function that solves the 4x4 system.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.calendar import HOLIDAYS_2025, is_weekend, season_term

TERMS = ["one", "season", "weekend", "holiday"]
COEFFICIENTS = ["intercept", "seasonal", "weekend", "holiday"]
MIN_DAYS = 5
FORECAST_DAYS = 28


def _design(date_col: str, holidays: Iterable[str | dt.date]) -> list[F.Column]:
    hol = [F.lit(dt.date.fromisoformat(h) if isinstance(h, str) else h) for h in holidays]
    flag = F.col(date_col).isin(*hol) if hol else F.lit(False)
    return [F.lit(1.0).alias("one"), season_term(date_col).alias("season"),
            is_weekend(date_col).cast("double").alias("weekend"),
            flag.cast("double").alias("holiday")]


def normal_equation_sums(days: DataFrame, keys: list[str], y: str) -> DataFrame:
    """Per group: n, the ten distinct entries of X'X and the four of X'y."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(TERMS):
        for b in TERMS[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(a) * F.col(y)).alias(f"xy_{a}"))
    return days.groupBy(*keys).agg(*aggs)


def _fit_groups(sums: DataFrame, keys: list[str], exact: bool, min_days: int) -> DataFrame:
    """Solve the normal equations of every group (one row of sums each).

    With ``exact`` a singular system gives NULL coefficients; otherwise the
    minimum-norm least-squares solution is used.  All systems of a batch are solved
    together.  The function refers only to numpy, pandas and its own locals, so it is
    shipped to the Python workers by value.
    """
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in sums.schema.fields if f.name in keys)
    schema = f"{key_schema}, n_days bigint, " + ", ".join(f"{c} double" for c in COEFFICIENTS)
    terms, coefficients = list(TERMS), list(COEFFICIENTS)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(terms)
        for rows in batches:
            xtx = np.zeros((len(rows), k, k))
            for i, a in enumerate(terms):
                for j, b in enumerate(terms[i:], i):
                    xtx[:, i, j] = xtx[:, j, i] = rows[f"xx_{a}_{b}"]
            xty = rows[[f"xy_{a}" for a in terms]].to_numpy(float)[:, :, None]
            scale = np.maximum(1.0, np.abs(xtx).max((1, 2), initial=0.0))[:, None, None]
            full = np.linalg.matrix_rank(xtx / scale, tol=1e-9) == k
            found = np.full((len(rows), k), np.nan)
            found[full] = np.linalg.solve(xtx[full], xty[full])[:, :, 0]
            if not exact:
                found[~full] = (np.linalg.pinv(xtx[~full], rcond=1e-9, hermitian=True) @ xty[~full])[:, :, 0]
            found[rows["n"].to_numpy() < min_days] = np.nan
            out = rows[keys].copy()
            out["n_days"] = rows["n"].astype("int64")
            for i, name in enumerate(coefficients):
                out[name] = pd.Series(found[:, i], index=rows.index).astype(object).where(~np.isnan(found[:, i]), None)
            yield out

    return sums.mapInPandas(fit, schema)


def fit_demand_factors(fct: DataFrame, holidays: Iterable[str | dt.date] = HOLIDAYS_2025,
                       year: int = 2025, min_days: int = MIN_DAYS) -> DataFrame:
    """Per market: the least-squares intercept, seasonal, weekend and holiday
    effects on daily market revenue (sum of the daily fact table's
    ``total_revenue`` per location and day of ``year``).  All four are NULL
    when the minimiser is not unique or fewer than ``min_days`` days have
    data."""
    hol = list(holidays)
    daily = (fct.where(F.year("sale_date") == year)
             .groupBy("location", "sale_date")
             .agg(F.sum("total_revenue").cast("double").alias("revenue")))
    design = daily.select("location", "revenue", *_design("sale_date", hol))
    sums = normal_equation_sums(design, ["location"], "revenue")
    return _fit_groups(sums, ["location"], exact=True, min_days=min_days)


def forecast_station_revenue(combined: DataFrame, stations: DataFrame, as_of: dt.date,
                             horizon_days: int = FORECAST_DAYS,
                             holidays: Iterable[str | dt.date] = HOLIDAYS_2025) -> DataFrame:
    """Forecast the daily shop and pump revenue of every station in ``stations``
    that has sold something, for the ``horizon_days`` days after ``as_of``.

    A day without sales since a station's first one counts as zero revenue, and no
    forecast is below zero.

    Each station and revenue kind gets its own demand-model fit over its
    station-days up to ``as_of`` (rows dated later, such as future-stamped
    sales, are ignored).  When a term cannot be identified (say, no holiday in
    the history) the minimum-norm solution is used, so every station with at
    least two days of history gets a forecast.
    """
    hol = list(holidays)
    sold = (combined.where(F.col("sale_date") <= F.lit(as_of))
            .join(stations.select("station_id").distinct(), "station_id")
            .select("station_id", "sale_date",
                    F.col("store_revenue").cast("double").alias("shop"),
                    F.col("fuel_revenue").cast("double").alias("fuel")))
    days = sold.groupBy("station_id").agg(F.min("sale_date").alias("first")).select(
        "station_id", F.explode(F.sequence("first", F.lit(as_of))).alias("sale_date"))
    history = days.join(sold, ["station_id", "sale_date"], "left").fillna(0.0, ["shop", "fuel"])
    long = history.select(
        "station_id", "sale_date",
        F.explode(F.array(F.struct(F.lit("shop").alias("kind"), F.col("shop").alias("y")),
                          F.struct(F.lit("fuel").alias("kind"), F.col("fuel").alias("y"))))
        .alias("kv")).select("station_id", "sale_date", "kv.kind", "kv.y")
    design = long.select("station_id", "kind", "y", *_design("sale_date", hol))
    fits = _fit_groups(normal_equation_sums(design, ["station_id", "kind"], "y"),
                       ["station_id", "kind"], exact=False, min_days=2)
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=horizon_days)
    future = fits.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date"))
    x = _design("forecast_date", hol)
    prediction = (F.col("intercept") * x[0] + F.col("seasonal") * x[1]
                  + F.col("weekend") * x[2] + F.col("holiday") * x[3])
    per_kind = future.select("station_id", "forecast_date", "kind", "n_days",
                             F.greatest(prediction, F.lit(0.0)).alias("forecast"))
    return (per_kind.groupBy("station_id", "forecast_date")
            .agg(F.max(F.when(F.col("kind") == "shop", F.col("forecast"))).alias("shop_revenue_forecast"),
                 F.max(F.when(F.col("kind") == "fuel", F.col("forecast"))).alias("fuel_revenue_forecast"),
                 F.max("n_days").alias("history_days")))
