"""Exact substring deduplication using a sparse suffix array.

Implements the method of Lee et al., *Deduplicating Training Data Makes Language Models Better*, 2022. Sorting one
suffix per byte would shuffle hundreds of times the corpus size, so only the suffixes at content-defined anchors are
sorted (:mod:`crosstide.llm.anchors`). No matches are lost:

1. Identical texts are deduplicated, and long texts are split into chunks so that each window belongs to one chunk.
2. Ranges that a hash proves unique are filtered out. A hash collision only leaves more data to sort.
3. Prefix doubling ranks the remaining anchors by their cores (:mod:`crosstide.llm.prefix_doubling`).
4. Two windows are equal if and only if their cores have the same rank and their few flanking bytes also match.

Full texts in step 1 and flanking bytes in step 4 are compared using digests of at least 128 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from crosstide.llm import anchors
from crosstide.llm.batches import split_batches_by_size
from crosstide.llm.prefix_doubling import find_tied_suffixes
from crosstide.llm.text import null_to_empty
from crosstide.operators.joins import join_lookup
from crosstide.scratch import materialize, get_scratch_root
from crosstide.session import get_shuffle_partitions, with_default
from crosstide.sinks.files import working_folder

_MIN_WINDOW_BYTES = 16
# Small enough for a batch's working arrays (8 bytes per input byte) to fit in the CPU cache.
_MAX_BATCH_BYTES = 128 << 10
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()})
_CORE_KEY = ("reach", "rank")
_VARIANTS_PER_SPLIT = 128


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, chunk_bytes: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Returns, per row: ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` as ``start`` and exclusive
    ``end``, and the ``kept`` bytes, which may be cut in the middle of a character. All occurrences are removed,
    including overlapping ones and those within one document, but a match never crosses a document boundary.
    ``chunk_bytes`` only affects performance.

    Null text is treated as empty. Ids are not used for matching, so a duplicate row loses all its text like any other
    copy, unless it is shorter than ``min_bytes``. Empty input yields empty output, and extra columns are ignored.
    """
    if min_bytes < _MIN_WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {_MIN_WINDOW_BYTES} bytes long")
    spark = docs.sparkSession
    text = null_to_empty("text").cast("binary")
    texts = docs.select(
        "doc_id", text.alias("text"), unhex(sha2(text, 256)).alias("digest")
    )
    # Let AQE use a shuffled hash join instead of a sort-merge join when every partition is small.
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hash_join_conf = with_default(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )
    with hash_join_conf, working_folder(
        spark, get_scratch_root(spark), "suffixes"
    ) as folder:
        chunks = materialize(_split_into_chunks(texts, min_bytes, chunk_bytes), folder)
        probes = materialize(
            _map_chunks(
                chunks.select("chunk", "text"),
                anchors.probes,
                min_bytes,
                anchors.PROBE_SCHEMA,
            ),
            folder,
        )
        candidates = chunks.select("chunk", "text").join(
            materialize(_find_candidate_ranges(probes), folder), "chunk"
        )
        phrases = materialize(
            _map_chunks(candidates, anchors.phrases, min_bytes, anchors.PHRASE_SCHEMA),
            folder,
        )
        ties = find_tied_suffixes(phrases, folder)
        blocks = phrases.select("chunk", "index", inline("blocks")).join(
            ties, ["chunk", "index"]
        )
        tied_spans = _find_tied_spans(materialize(blocks, folder), min_bytes, folder)
        spans = materialize(
            _collect_spans_by_text(
                tied_spans.union(_find_trivial_spans(chunks, probes, min_bytes)), chunks
            )
        )

    removal_result = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        "text", "spans"
    )
    result_df = texts.join(spans, "digest", "left").select(
        "doc_id", length("text").alias("n_bytes"), removal_result.alias("cut")
    )
    return result_df.select("doc_id", "n_bytes", "cut.*")


def _split_into_chunks(texts: DataFrame, window: int, chunk_bytes: int) -> DataFrame:
    """Deduplicate texts and split them into numbered chunks that overlap so each window falls in exactly one."""
    distinct = (
        texts.where(length("text") >= window)
        .groupBy("digest")
        .agg(first("text").alias("text"), (count("*") > 1).alias("copied"))
    )
    chunk_offsets = sequence(lit(0), length("text") - window, lit(chunk_bytes))
    text = substring("text", col("origin") + 1, chunk_bytes + window - 1)
    chunks = distinct.withColumn("origin", explode(chunk_offsets)).withColumn(
        "text", text
    )
    return chunks.withColumns(
        {"size": length("text"), "chunk": monotonically_increasing_id()}
    )


def _find_candidate_ranges(probes: DataFrame) -> DataFrame:
    """Return the ranges of potentially duplicated windows in each ``chunk``."""
    repeated = probes.groupBy("probe").count().where(col("count") > 1).select("probe")
    ranges = join_lookup(probes, repeated, ["probe"], "left_semi").groupBy("chunk")
    return ranges.agg(collect_list(struct("first", "count")).alias("suspects"))


def _map_chunks(
    chunks: DataFrame, batch_fn: Callable, window: int, schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch_fn(batch, window)
            for batch in split_batches_by_size(batches, _MAX_BATCH_BYTES)
        )

    return chunks.mapInArrow(map_batches, schema)


def _find_unique_windows(tied_blocks: DataFrame, folder: str) -> DataFrame:
    """Return the ``chunk`` and ``start`` of windows that occur only once even though their cores are tied.

    Inside a repeated passage entire blocks are identical, so a block-level count resolves them. Only the cores at the
    passage boundaries, which have a unique block, are exploded into windows and counted locally within a task. A core
    with many variants is salted across tasks, and only then are its repeated windows shuffled again for a global count.
    """
    blocks = tied_blocks.withColumn("copies", lit(1)).withColumnRenamed(
        "first", "start"
    )
    variants = materialize(_count_copies(blocks, "lead", "count", "flanks"), folder)
    num_splits = ceil(count("*") / _VARIANTS_PER_SPLIT).alias("shares")
    cores = (
        variants.groupBy(*_CORE_KEY)
        .agg(num_splits, F.min("copies").alias("fewest"))
        .where(col("fewest") == 1)
    )
    salted_variants = join_lookup(variants, cores, _CORE_KEY, "inner").withColumn(
        "share", pmod(F.hash("chunk", "start"), "shares")
    )

    shift = col("shift")
    shifts = explode(sequence(lit(0), col("count") - 1))
    flanks = substring("flanks", shift + 1, length("flanks") - col("count") + 1)
    windows = (
        salted_variants.repartition(
            get_shuffle_partitions(tied_blocks.sparkSession), *_CORE_KEY, "share"
        )
        .withColumn("shift", shifts)
        .withColumns(
            {
                "lead": col("lead") - shift,
                "flanks": flanks,
                "start": col("start") + shift,
            }
        )
    )
    is_unique = col("copies") == 1
    partial_counts = _count_copies(windows, "share", "shares", "lead", "flanks").where(
        is_unique | (col("shares") > 1)
    )
    return (
        _count_copies(partial_counts, "lead", unhex(md5("flanks")))
        .where(is_unique)
        .select("chunk", "start")
    )


def _count_copies(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``copies`` by core and ``keys``. ``chunk`` and ``start`` are only meaningful for groups with one copy."""
    location_aggs = (F.min(name).alias(name) for name in ("chunk", "start"))
    return df.groupBy(*_CORE_KEY, *keys).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_tied_spans(tied_blocks: DataFrame, window: int, folder: str) -> DataFrame:
    """Return the spans (``chunk``, ``start``, ``end``) covered by the tied blocks' windows, excluding unique windows."""

    def compute_spans(ranges: pa.Array, unique_starts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _merge_window_spans(*chunk, window)
                for chunk in zip(ranges, unique_starts)
            ],
            _SPANS_TYPE,
        )

    ranges = tied_blocks.groupBy("chunk").agg(
        collect_list(struct("first", "count")).alias("ranges")
    )
    unique_starts = (
        _find_unique_windows(tied_blocks, folder)
        .groupBy("chunk")
        .agg(collect_list("start").alias("exceptions"))
    )
    spans = arrow_udf(compute_spans, from_arrow_type(_SPANS_TYPE))(
        "ranges", coalesce("exceptions", array())
    )
    return ranges.join(unique_starts, "chunk", "left").select("chunk", inline(spans))


def _merge_window_spans(
    ranges: pa.ListScalar, unique_starts: pa.ListScalar, window: int
) -> list[tuple]:
    range_starts, counts = (field.to_numpy() for field in ranges.values.flatten())
    is_repeated = anchors.coverage_mask(
        (range_starts + counts).max(), range_starts, counts
    )
    is_repeated[unique_starts.values.to_numpy()] = False
    starts = np.flatnonzero(is_repeated)
    is_gap = np.diff(starts, prepend=-np.inf, append=np.inf) > window
    return list(
        zip(starts[is_gap[:-1]].tolist(), (starts[is_gap[1:]] + window).tolist())
    )


def _find_trivial_spans(chunks: DataFrame, probes: DataFrame, window: int) -> DataFrame:
    """Return the spans that need no suffix sorting: periodic runs and entire texts that have an exact duplicate."""
    end = col("first") + col("count") + (window - 1)
    periodic = probes.where(isnull("probe")).select("chunk", "first", end)
    return periodic.union(chunks.where("copied").select("chunk", lit(0), "size"))


def _collect_spans_by_text(spans: DataFrame, chunks: DataFrame) -> DataFrame:
    """Collect the ``spans`` from all chunks of each text, keyed by ``digest``. Spans may overlap."""
    absolute_span = struct(
        *((col("origin") + col(name)).alias(name) for name in ("start", "end"))
    )
    return (
        spans.join(chunks, "chunk")
        .groupBy("digest")
        .agg(collect_list(absolute_span).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged: list[dict] = []
        for span in sorted(text_spans or (), key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), len(text)],
        )
        results.append((merged, b"".join(text[start:end] for start, end in gaps)))
    return pa.array(results, _REMOVAL_RESULT_TYPE)
