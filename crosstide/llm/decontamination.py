"""Benchmark contamination detection using a prefix-filtered set similarity join, built on native Spark functions.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document span that may
miss up to ``m`` of them must contain one of the first ``m + 1``, so only those prefixes are joined to the documents.
Length and position filters then leave a few window-sized candidate spans, which are verified word by word, so hash
collisions cannot cause a match. See Xiao et al., *Efficient Similarity Joins for Near Duplicate Detection*, 2008.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crosstide.llm.rows import pack_rows, row_key, unpack_rows
from crosstide.llm.text import ALNUM_WORD_PATTERN, extract_lowercase_words, word_count
from crosstide.operators.selection import pushdown_barrier
from crosstide.scratch import materialize

# Broadcast overhead per window word, excluding its characters: its array slot and its shingle entry.
_WORD_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter or ``window_words``
    is None. It matches a span of the same length that contains at least ``min_containment`` of its shingles, each
    within ``max_shift`` words of its original offset. A shorter document is treated as a single span, provided it is
    long enough to hold that many shingles. The defaults require an exact match. A lower containment tolerates word
    substitutions, and a nonzero shift tolerates insertions and deletions.

    If the estimated prefix index size exceeds ``broadcast_bytes``, a shuffle join is used, with the same result.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    min_containment: float = 1.0
    max_shift: int = 0
    broadcast_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.min_containment <= 1 or self.max_shift < 0:
            raise ValueError(
                "the containment must be above 0 and at most 1, and the shift can't be negative"
            )

    def width(self) -> Column:
        """Return the number of words per shingle of ``window``."""
        return least(size("window"), lit(self.shingle_words))

    def last_offset(self) -> Column:
        """Return the start offset of the last shingle in ``window``."""
        return size("window") - self.width()

    def may_lack(self) -> Column:
        """Return the maximum number of shingles of ``window`` that a match may be missing."""
        max_missing = floor(
            F.round((self.last_offset() + 1) * (1 - self.min_containment), 9)
        )
        return least(max_missing.cast("int"), self.last_offset())

    def offsets_near(self, offset: Column) -> Column:
        """Return the offsets within a match where the shingle at ``offset`` of ``window`` may start."""
        first = offset - self.max_shift
        last = offset + self.max_shift
        return sequence(greatest(first, lit(0)), least(last, self.last_offset()))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words), and sorted ``item_ids`` and ``spans`` per document.

    Spans are window matches, given as zero-based word positions ``start`` and exclusive ``end``. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lowercased. Null or empty text has no words, in either table.
    Items with a null id still match but are omitted from ``item_ids``, and duplicate items are listed once. Duplicate
    documents each produce a row, an empty benchmark matches nothing, and extra columns are ignored.
    """
    item_windows = _build_item_windows(benchmark, config.window_words)
    hits = (
        _find_occurrences(docs, item_windows, config)
        .join(item_windows, "window")
        .groupBy("key")
        .agg(
            collect_set("item_id").alias("item_ids"),
            collect_set(struct("start", "end")).alias("spans"),
        )
    )
    word_counts = docs.select(
        "doc_id",
        _key(docs).alias("key"),
        word_count("text", ALNUM_WORD_PATTERN).alias("n_words"),
    )
    sorted_arrays = {
        name: sort_array(coalesce(name, array())) for name in ("item_ids", "spans")
    }
    report = word_counts.join(hits, "key", "left").withColumns(sorted_arrays)
    return report.select(
        "doc_id",
        "n_words",
        _covered_length(col("spans")).alias("n_hit"),
        "item_ids",
        "spans",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`detect_contamination` finds no match."""
    occurrences = _find_occurrences(
        docs, _build_item_windows(benchmark, config.window_words), config
    )
    contaminated_keys = materialize(occurrences.select("key").distinct())
    return unpack_rows(
        pack_rows(docs, key=_key(docs)).join(contaminated_keys, "key", "left_anti")
    )


def _key(docs: DataFrame) -> Column:
    return row_key(docs.select("doc_id", "text"))


def _find_occurrences(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document ``key``, ``start``, ``end`` and ``window`` of every match, possibly with duplicates."""
    windows = item_windows.select("window").distinct()
    window_bytes = (
        octet_length(array_join("window", "")).cast("long")
        + size("window") * _WORD_OVERHEAD_BYTES
    )
    entries_per_window = (config.may_lack() + 1) * (2 * config.max_shift + 1)
    total_bytes, widths = windows.agg(
        F.sum(window_bytes * entries_per_window), collect_set(config.width())
    ).first()
    can_broadcast = (total_bytes or 0) <= config.broadcast_bytes

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast(df) if can_broadcast else df

    tokenized_docs = docs.select(
        _key(docs).alias("key"),
        pushdown_barrier(extract_lowercase_words("text", ALNUM_WORD_PATTERN)).alias(
            "words"
        ),
    )
    doc_shingles = _explode_shingles(
        tokenized_docs, "words", "position", [lit(width) for width in widths or [1]]
    )
    window_shingles = _explode_shingles(windows, "window", "offset", [config.width()])
    shared_shingles = doc_shingles.join(
        maybe_broadcast(window_shingles.select("shingle").distinct()),
        "shingle",
        "left_semi",
    )
    prefix_index = materialize(
        _build_prefix_index(
            window_shingles, shared_shingles.groupBy("shingle").count(), config
        )
    )

    start = col("position") - col("offset")
    candidates = (
        doc_shingles.withColumn("n_words", size("words"))
        .join(maybe_broadcast(prefix_index), "shingle")
        .filter(col("n_words") >= size("window") - config.may_lack())
        .filter(start.between(0, greatest(col("n_words") - size("window"), lit(0))))
        .withColumn("start", start)
    )
    if not can_broadcast:
        # Drop and rejoin the word array to avoid shuffling a copy of it with every shingle.
        candidates = candidates.drop("words").join(
            tokenized_docs.dropDuplicates(["key"]), "key"
        )
    end = least(col("start") + size("window"), "n_words")
    return _verify_candidates(candidates, config).select(
        "key", "start", end.alias("end"), "window"
    )


def _verify_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep candidates whose span of ``words`` at ``start`` meets the containment threshold for ``window``."""
    span_words = F.slice("words", col("start") + 1, size("window"))
    if config.min_containment == 1 and config.max_shift == 0:
        return candidates.filter(span_words.eqNullSafe(col("window")))

    def is_missing(offset: Column) -> Column:
        width = config.width()
        shingle = F.slice("window", offset + 1, width)
        return ~exists(
            config.offsets_near(offset),
            lambda pos: F.slice("stretch", pos + 1, width) == shingle,
        )

    missing_offsets = F.filter(sequence(lit(0), config.last_offset()), is_missing)
    return candidates.withColumn("stretch", pushdown_barrier(span_words)).filter(
        size(missing_offsets) <= config.may_lack()
    )


def _build_item_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs of the benchmark."""
    items = benchmark.select(
        "item_id",
        pushdown_barrier(extract_lowercase_words("text", ALNUM_WORD_PATTERN)).alias(
            "words"
        ),
    )
    length = (
        size("words")
        if window_words is None
        else least(size("words"), lit(window_words))
    )
    starts = sequence(lit(1), size("words") - length + 1)
    exploded = items.filter(size("words") > 0).withColumn("start", explode(starts))
    return materialize(
        exploded.select(
            "item_id", F.slice("words", col("start"), length).alias("window")
        ).distinct()
    )


def _explode_shingles(
    df: DataFrame, words_col: str, position_col: str, widths: list[Column]
) -> DataFrame:
    """Return one row per word n-gram of each width, with its zero-based position and its hash as ``shingle``."""
    with_widths = df.withColumn("width", explode(array(*widths))).filter(
        col("width") <= size(words_col)
    )
    exploded = with_widths.withColumn(
        position_col, explode(sequence(lit(0), size(words_col) - col("width")))
    )
    return exploded.withColumn(
        "shingle", xxhash64(F.slice(words_col, col(position_col) + 1, col("width")))
    ).drop("width")


def _build_prefix_index(
    window_shingles: DataFrame, shingle_counts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per ``window``, prefix ``shingle`` present in the corpus, and allowed ``offset``."""
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    with_counts = window_shingles.join(shingle_counts, "shingle", "left")
    ordered = with_counts.groupBy("window").agg(
        sort_array(collect_list(sort_key)).alias("by_rarity")
    )
    prefixes = ordered.select(
        "window", inline(F.slice("by_rarity", 1, config.may_lack() + 1))
    )
    offsets = explode(config.offsets_near(col("offset")))
    return prefixes.filter(col("count") > 0).select(
        "window", "shingle", offsets.alias("offset")
    )


def _covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["length"] + added_length).alias("length"), max_end.alias("reach")
        )

    return aggregate(
        spans, struct(lit(0).alias("length"), lit(0).alias("reach")), merge_span
    )["length"]
