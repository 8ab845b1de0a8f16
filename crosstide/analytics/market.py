"""Market-wide signal analytics across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    median,
    substring,
    unix_date,
    xxhash64,
)

from crosstide.functions.spreads import spread
from crosstide.functions.times import format_date
from crosstide.model import CATEGORIES, LONG_TERM, SHORT_TERM
from crosstide.operators.components import connected_components, build_edges_by_key
from crosstide.operators.joins import join_lookup, build_nearest_date_lookup
from crosstide.operators.markets import with_asset_class
from crosstide.scratch import checkpoint

# 2**15 HyperLogLog registers give the distinct counts a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def breadth(flagged_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the symbols with a bar, in an uptrend and with a crossover, per day and asset class."""
    return (
        with_asset_class(flagged_bars, instruments)
        .groupBy("date", "asset_class")
        .agg(
            count("*").alias("symbols"),
            *(
                count_if(spread(pair) > 0).alias(f"above_{pair.suffix}")
                for pair in (SHORT_TERM, LONG_TERM)
            ),
            *(count_if(category.name).alias(category.name) for category in CATEGORIES),
        )
    )


def lead_lag(
    events: DataFrame, benchmark_events: DataFrame, max_days: int = 30
) -> DataFrame:
    """Summarize the lag to a single benchmark symbol's nearest same-category event, per symbol and category.

    A negative lag means the symbol crossed first. Events with no benchmark event within ``max_days`` are unmatched.
    """
    # Safe to broadcast: at most one row per category and calendar day, regardless of feed size.
    benchmark_lookup = broadcast(
        build_nearest_date_lookup(
            benchmark_events, ["category_num"], max_days, "_benchmark_date"
        )
    )
    lag_days = datediff("date", "_benchmark_date")
    return (
        events.join(benchmark_lookup, ["category_num", "date"], "left")
        .groupBy("symbol", "category_num")
        .agg(
            count("*").alias("event_count"),
            count(lag_days).alias("matched_count"),
            count_if(lag_days < 0).alias("lead_count"),
            median(lag_days).alias("median_lag_days"),
        )
    )


def approx_symbols_with_signals(events: DataFrame) -> DataFrame:
    """Count events and approximate distinct symbols per category and ``period`` (``YYYY-MM``, ``YYYY`` or ``all``).

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    month = col("_month")
    monthly_sketches = events.groupBy(
        substring(format_date("date"), 1, 7).alias("_month"), "category_num"
    ).agg(
        count("*").alias("_events"),
        hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("_sketch"),
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(month, substring(month, 1, 4), lit("all")))
        )
        .groupBy("period", "category_num")
        .agg(
            F.sum("_events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("symbols"),
        )
    )


def group_symbols_by_shared_events(events: DataFrame, run_length: int = 4) -> DataFrame:
    """Group symbols into connected components, linking those that share ``run_length`` consecutive events.

    Each symbol with an event is labelled with its component's minimum symbol and size.
    """
    event_window = Window.partitionBy("symbol").orderBy("_event")
    encoded_events = events.select(
        "symbol",
        (unix_date("date") * len(CATEGORIES) + col("category_num")).alias("_event"),
    )
    run_cols = {
        f"_event_{offset}": lead("_event", offset).over(event_window)
        for offset in range(run_length)
    }
    runs = checkpoint(encoded_events.withColumns(run_cols).drop("_event"))

    components = connected_components(
        build_edges_by_key(runs.dropna(), "symbol", list(run_cols))
    ).withColumnRenamed("node", "symbol")
    group_sizes = components.groupBy(col("root").alias("group_symbol")).agg(
        (count("*") + 1).alias("group_size")
    )
    symbols = runs.select("symbol").distinct().join(components, "symbol", "left")
    symbol_groups = join_lookup(
        symbols.withColumn("group_symbol", coalesce("root", "symbol")),
        group_sizes,
        ["group_symbol"],
    )
    return symbol_groups.select("symbol", "group_symbol", "group_size").fillna(
        {"group_size": 1}
    )
