"""Mix sources to target weights using full epochs plus a quality-weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, *Weighted Random Sampling with a Reservoir*, 2006: each document gets an
exponential random key divided by its quality, and documents are selected by ascending key up to their source's budget.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from crosstide.llm.prefix_sums import with_global_rank, with_exclusive_prefix_sum
from crosstide.llm.rows import pack_rows, unpack_rows
from crosstide.llm.text import NON_WHITESPACE_PATTERN, null_to_empty, word_count
from crosstide.scratch import materialize


def prose_share() -> Column:
    """Return a simple quality score: the smoothed fraction of characters that are letters or whitespace, squared."""
    text = null_to_empty("text")
    return F.pow(
        1 - regexp_count(text, lit(r"[^\p{L}\p{M}\s]")) / (length(text) + 1), 2
    )


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` copies per document.

    ``quality`` returns a column expression over the documents. Those with a null, NaN or non-positive quality are
    sampled last.
    """

    share: float = 1.0
    max_epochs: int = 3
    quality: Callable[[], Column] = prose_share
    seed: int = 0


def mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of ``docs``, each repeated according to its ``copies`` in :func:`mix_report`.

    The plan for each source is just an epoch count and a cutoff key, so the text is never sorted, and is not shuffled
    at all as long as the plan is small enough for Spark to broadcast.
    """
    plan = _build_sampling_plan(
        _compute_sizes_and_keys(docs, settings), weights, settings
    )
    with_copies = _with_copy_counts(
        pack_rows(docs, source=col("source"), key=_sampling_key(settings)), plan
    )
    return unpack_rows(
        with_copies.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def mix_report(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per document.

    Sizes, targets and ``taken`` are in words. ``weights`` has ``source`` and ``weight`` columns. Targets are
    proportional to the weights and capped at ``max_epochs`` times the source size, with any excess redistributed to
    the other sources by weight. A source contributes every document once per full epoch, then whole documents in
    sampling order for as long as that brings it closer to its target.

    Null is treated as a regular source. Sources without a positive weight and texts without words contribute nothing.
    Rows with the same id, text and quality each count in full and are sampled together. Empty input gives empty
    output, extra columns are ignored, and the result depends on the seed but not on row order or partitioning.
    """
    doc_stats = _compute_sizes_and_keys(docs, settings)
    with_copies = _with_copy_counts(
        doc_stats, _build_sampling_plan(doc_stats, weights, settings)
    )
    sampled_words = col("copies") * col("size")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_global_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", get(weights, (col("rank") % len(cycle)).cast("int")).alias("weight")
    )


def _sampling_key(settings: MixSettings) -> Column:
    """Return an exponential variate with the document's quality as its rate, or null if the text has no words.

    The value is derived from a hash so that reruns are deterministic.
    """
    text = null_to_empty("text")
    uniform = (
        shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", text), 12) + 0.5
    ) / 2**52
    rate = greatest(nanvl(settings.quality().cast("double"), lit(0.0)), lit(1e-100))
    return when(text.rlike(NON_WHITESPACE_PATTERN), -log(uniform) / rate)


def _compute_sizes_and_keys(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = word_count("text", NON_WHITESPACE_PATTERN).cast("long")
    return materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_key(settings).alias("key")
        )
    )


def _build_sampling_plan(
    doc_stats: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size, target, number of full ``epochs``, and ``cutoff`` key for the partial epoch."""
    targets = _compute_source_targets(doc_stats, weights, settings)
    targets = targets.withColumn(
        "epochs", floor(col("target") / greatest("source_size", lit(1)))
    )

    ranked = with_global_rank(
        doc_stats.select("source", "size", "key").dropna(subset="key"),
        ["source", "key"],
    )
    prefix_sums = _join_on_source(
        with_exclusive_prefix_sum(ranked, "size", "before", ["source"]), targets
    )
    budget = col("target") - col("epochs") * col("source_size")
    sampled = prefix_sums.filter(col("before") + col("size") / 2 <= budget)
    return materialize(
        _join_on_source(
            targets, sampled.groupBy("source").agg(F.max("key").alias("cutoff"))
        )
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``: its weight times a common scale factor, up to its cap."""
    positive_weights = weights.filter(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _join_on_source(
            sizes,
            positive_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        )
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * settings.max_epochs

    # Water-filling: each iteration raises the scale until the uncapped sources would cover the remaining budget.
    # This converges within one iteration per source, and usually after a few.
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining_budget = settings.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                least(cap.cast("double"), scale * weight).alias("target"),
            )
        scale = next_scale


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    copies = col("epochs") + when(col("key") <= col("cutoff"), 1).otherwise(0)
    return _join_on_source(df, plan).withColumn(
        "copies", when(isnull("key"), 0).otherwise(copies).cast("int")
    )


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Null-safe left join on ``source``. Spark broadcasts a small lookup, and otherwise splits skewed partitions."""
    lookup = lookup.withColumnRenamed("source", "_source")
    return df.join(lookup, col("source").eqNullSafe(col("_source")), "left").drop(
        "_source"
    )
