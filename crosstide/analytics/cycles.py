"""Signal recurrence analytics: interval statistics, signal ages, trend phases and survival curves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    cume_dist,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    median,
    min_by,
    percentile_approx,
    posexplode,
    product,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from crosstide.functions.windows import date_window, cumulative_window
from crosstide.model import DAILY, OPPOSITE_CATEGORIES
from crosstide.operators.crossovers import events_with_last_bar, lowest_code
from crosstide.operators.intervals import interval_aggregates, with_previous_event
from crosstide.operators.markets import with_asset_class


def with_interval_stats(intervals: DataFrame) -> DataFrame:
    """Compare each interval with all intervals of the same symbol and category.

    ``z_score`` is null when the intervals don't vary. ``share_not_longer`` includes the interval itself.
    """
    days = col("days_between")
    group_window = Window.partitionBy("symbol", "category_num")
    mean = avg(days).over(group_window)
    return intervals.select(
        "symbol",
        "category_num",
        col("date").alias("cross_date"),
        days,
        mean.alias("mean_days"),
        median(days).over(group_window).alias("median_days"),
        try_divide(days - mean, stddev_samp(days).over(group_window)).alias("z_score"),
        cume_dist().over(group_window.orderBy(days)).alias("share_not_longer"),
    )


def compute_signal_ages(events: DataFrame, as_of: date) -> DataFrame:
    """Compute the age of the latest event per symbol and category, and classify it against past intervals.

    The status is ``record`` if the age exceeds the longest interval, ``overdue`` if it exceeds the mean, else ``normal``.
    """
    age = col("age_days")
    status = (
        when(col("max_days").isNull(), "no_history")
        .when(age > col("max_days"), "record")
        .when(age > col("mean_days"), "overdue")
        .otherwise("normal")
    )
    by_category = with_previous_event(events, DAILY).groupBy("symbol", "category_num")
    return by_category.agg(
        F.max("date").alias("last_date"),
        datediff(lit(as_of), F.max("date")).alias("age_days"),
        avg("days_between").alias("mean_days"),
        F.max("days_between").alias("max_days"),
    ).withColumn("status", status)


def build_trend_phases(flagged_bars: DataFrame, as_of: date) -> DataFrame:
    """Build one row per trend phase, from a crossover to the next of the same pair, with its duration and prices.

    The boundary bar belongs to both phases. The last phase has a null ``end_date`` and runs until ``as_of``.
    """
    phase_start = F.max(when(col("_code").isNotNull(), col("date"))).over(
        cumulative_window("_pair")
    )
    phases = (
        flagged_bars.select(
            "symbol",
            "date",
            "close",
            array(*map(lowest_code, OPPOSITE_CATEGORIES)).alias("_codes"),
        )
        .repartition("symbol")
        .select("symbol", "date", "close", posexplode("_codes").alias("_pair", "_code"))
        .withColumn("start_date", phase_start)
        .filter(col("start_date").isNotNull())
        .groupBy("symbol", "_pair", "start_date")
        .agg(
            F.max("_code").alias("category_num"),
            min_by("close", "date").alias("start_price"),
            max_by("close", "date").alias("_last"),
            F.max("close").alias("_high"),
            F.min("close").alias("_low"),
        )
    )
    phase_window = Window.partitionBy("symbol", "_pair").orderBy("start_date")
    end_date, next_start_price = (
        lead(name).over(phase_window) for name in ("start_date", "start_price")
    )
    return phases.select(
        "symbol",
        "start_date",
        "category_num",
        end_date.alias("end_date"),
        datediff(coalesce(end_date, lit(as_of)), "start_date").alias("phase_days"),
        "start_price",
        coalesce(next_start_price, "_last").alias("end_price"),
        greatest(next_start_price, "_high").alias("high_price"),
        least(next_start_price, "_low").alias("low_price"),
    )


def pooled_stats(intervals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate interval statistics by category and asset class, with market-wide totals marked by ``is_total``."""
    is_first_interval = row_number().over(date_window("category_num")) == 1
    classified_intervals = with_asset_class(
        intervals.withColumn("_first", is_first_interval), instruments
    )
    keys = ["asset_class", "category_num"]
    stats = classified_intervals.groupingSets([keys, ["category_num"]], *keys).agg(
        (grouping("asset_class") == 1).alias("is_total"),
        count_if("_first").alias("symbols"),
        *interval_aggregates(),
    )
    return stats.fillna({"asset_class": "all"}).select(
        "is_total", *stats.drop("is_total").columns
    )


def interval_quantiles(
    intervals: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate market-wide interval quantiles per category, with a rank error of at most 0.1%."""
    quantiles = percentile_approx(
        "days_between", [pct / 100 for pct in percentiles], 1000
    )
    category_quantiles = intervals.groupBy("category_num").agg(
        count("*").alias("interval_count"), quantiles.alias("_days")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "_days")
    ).alias("pct", "days_between")
    return category_quantiles.select("*", exploded_quantiles).select(
        "category_num", "pct", "interval_count", "days_between"
    )


def survival_curve(flagged_bars: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability that a signal has not recurred after ``wait_days``, per category.

    The wait after a symbol's last event is right-censored at its last bar. Dropping censored observations would
    bias the wait times downward.
    """
    next_event_date = lead("date").over(date_window("category_num"))
    wait_times = events_with_last_bar(flagged_bars).select(
        "category_num",
        datediff(coalesce(next_event_date, "last_bar_date"), "date").alias("wait_days"),
        next_event_date.isNotNull().alias("_ended"),
    )
    # After this aggregation, each category has at most one row per day of the lookback.
    wait_counts = wait_times.groupBy("category_num", "wait_days").agg(
        count("*").alias("_waits"), count_if("_ended").alias("ended")
    )
    category_window = Window.partitionBy("category_num")
    at_risk = F.sum("_waits").over(category_window.orderBy(desc("wait_days")))
    survival = product(1 - col("ended") / col("at_risk")).over(
        category_window.orderBy("wait_days")
    )
    risk_table = wait_counts.withColumn("at_risk", at_risk).filter(col("ended") > 0)
    return risk_table.select(
        "category_num", "wait_days", "at_risk", "ended", survival.alias("survival")
    )
