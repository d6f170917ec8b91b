"""Where prices stand over longer times: usual bands, steady stretches and watchlist indexes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotemill.functions.text import label_unit, name_key, strip
from quotemill.plans.market_queries import daily_consensus_prices
from quotemill.plans.stored_queries import stored_of
from quotemill.session import new_run_dir
from quotemill.sources.tables import read_terms, table_path

BAND_DAYS = [7, 28]
#: Sketch size; ranks are then off by well under one in a hundred, and small series are kept whole.
SKETCH_SIZE = 1024
#: What a further stretch of steady prices must save in squared logarithms.
STRETCH_COST = 0.02


# -- usual price bands ---------------------------------------------------------------


def add_days(quotes: DataFrame, summaries: str) -> None:
    """Write one price summary per series and day of ``quotes`` into the table ``summaries``.

    The days of ``quotes`` are replaced, all other days stay as they are and are not read.
    """
    q = quotes.where(F.col("commodity").isNotNull() & F.col("timestamp").isNotNull() & (F.col("price") > 0) & ~F.isnan("price"))
    series = q.groupBy(name_key("commodity").alias("name_key"), label_unit("commodity").alias("unit"), F.to_date("timestamp").alias("day"))
    daily = series.agg(F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries)


def bands(summaries: DataFrame, window_days: list[int] = BAND_DAYS) -> DataFrame:
    """The 10th, 50th and 90th percentile price of each series over the days up to each of its own.

    Every summary is handed to the days whose windows hold it, so no series is sorted in one task.
    """
    window = F.explode(F.array(*map(F.lit, window_days))).alias("window_days")
    held = summaries.select("name_key", "unit", "day", "prices", window)
    after = F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("after")
    held = held.select("name_key", "unit", "window_days", "prices", F.col("day").alias("own"), after)
    held = held.select("name_key", "unit", F.date_add("own", F.col("after")).alias("day"), "window_days", "prices", "after")
    merged = held.groupBy("name_key", "unit", "day", "window_days").agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"), F.min("after").alias("nearest"))
    at = lambda share: F.kll_sketch_get_quantile_double("prices", F.lit(share))
    return merged.where("nearest = 0").select(
        "name_key", "unit", "day", "window_days", F.kll_sketch_get_n_double("prices").alias("n"), at(0.1).alias("p10"), at(0.5).alias("p50"), at(0.9).alias("p90")
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored quotes by day, and answer all windows from the summaries."""
    summaries = new_run_dir(spark, "price-summaries")
    add_days(stored_of(spark, data_dir), summaries)
    return bands(spark.read.parquet(summaries))


# -- steady stretches ----------------------------------------------------------------


def cuts(values: np.ndarray, cost: float) -> list[int]:
    """First positions of the stretches that give the least squared distance from their means, plus ``cost`` each."""
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, first = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    for end in range(1, len(values) + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = best[:end] + np.maximum(spread, 0) + cost
        first[end] = total.argmin()
        best[end] = total[first[end]]
    found, end = [], len(values)
    while end:
        end = int(first[end])
        found.append(end)
    return found[::-1]


def steady_stretches(prices: DataFrame, cost: float = STRETCH_COST) -> DataFrame:
    """Cut the daily prices (name_key, unit, day, price) of each series into stretches of steady level.

    A series has one price a day, so a task holds a few thousand of them at most.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        logs = np.log(series["price"].to_numpy())
        begins = cuts(logs, cost)
        ends = [*begins[1:], len(logs)]
        level = np.exp([logs[a:b].mean() for a, b in zip(begins, ends)])
        return pd.DataFrame(
            {
                "name_key": series["name_key"][0], "unit": series["unit"][0], "first_day": series["day"][begins].to_numpy(),
                "last_day": series["day"][[b - 1 for b in ends]].to_numpy(), "points": np.diff([*begins, len(logs)]), "level": level,
                "step": [None, *(level[1:] / level[:-1] - 1)],
            }
        )

    schema = "name_key string, unit string, first_day date, last_day date, points long, level double, step double"
    return prices.select("name_key", "unit", "day", "price").groupBy("name_key", "unit").applyInPandas(cut, schema)


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady stretches of every commodity's daily prices; labels without a name are left out."""
    return steady_stretches(daily_consensus_prices(spark, data_dir).where(~F.col("name_key").rlike("^[0-9]*$")))


# -- watchlist indexes ---------------------------------------------------------------


def list_index(prices: DataFrame, terms: DataFrame) -> DataFrame:
    """One index for each list of terms, 100 on its first day, from daily prices (name_key, unit, day, price).

    A day moves the index by the mean logarithmic move of all series priced before it; a series
    without a price that day hasn't moved, and one that joins moves nothing.  A series' move since
    its last price falls on the day of the new one, so no price has to be filled in.
    """
    members = terms.select("list_name", F.lower(strip("term")).alias("name_key")).where("name_key != ''").distinct()
    before = F.lag("price").over(Window.partitionBy("name_key", "unit").orderBy("day"))
    daily = (
        prices.withColumn("before", before).join(members, "name_key").groupBy("list_name", "day")
        .agg(F.sum(F.log(F.col("price") / F.col("before"))).alias("moved"), F.count_if(F.col("before").isNull()).alias("joined"), F.count("*").alias("priced"))
    )
    days = daily.groupBy("list_name").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("list_name").orderBy("day")
    every = days.join(daily, ["list_name", "day"], "left").fillna(0, ["moved", "joined", "priced"])
    every = every.withColumn("members", F.sum("joined").over(so_far))
    step = F.coalesce(F.try_divide("moved", F.col("members") - F.col("joined")), F.lit(0.0))
    return every.withColumn("step", step).select("list_name", "day", (100 * F.exp(F.sum("step").over(so_far))).alias("index_value"), "members", "priced")


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily index of every watchlist."""
    return list_index(daily_consensus_prices(spark, data_dir), read_terms(spark, table_path(data_dir, "watch_terms")))
