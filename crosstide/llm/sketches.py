"""Document fingerprints: bottom-k sketches of shingle hashes, built from native Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles. It is a uniform sample of
the shingle set, and is consistent across texts because equal shingles have equal hashes. See Broder, *On the
Resemblance and Containment of Documents*, 1997, and Beyer et al., *On Synopses for Distinct-Value Estimation under
Multiset Operations*, 2007.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crosstide.llm.text import (
    NON_WHITESPACE_PATTERN,
    extract_lowercase_words,
    bind_once,
)

# Long texts are sketched in chunks of this many shingles to avoid holding or sorting all their hashes at once.
_SHINGLES_PER_CHUNK = 4096


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes and estimates cardinality and similarity from them.

    Estimates are exact for texts with fewer than ``k`` shingles. Otherwise the relative standard error of the count is
    about ``1 / sqrt(k)``, and the standard error of resemblance is about half that. All methods except
    :meth:`merge_groups` return row-level expressions, so ids, duplicate rows and other columns have no effect. A null
    sketch is treated as empty.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, of at least one word each"
            )

    def sketch(self, text: Column | str) -> Column:
        """Build the sketch of a full text, splitting on whitespace and lowercasing A-Z.

        A text shorter than a shingle counts as one shingle. A null text or one with no words yields an empty sketch.
        """

        def sketch_words(words: Column) -> Column:
            num_shingles = greatest(size(words) - (self.shingle_words - 1), lit(1))

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start,
                    least(chunk_start + (_SHINGLES_PER_CHUNK - 1), num_shingles),
                )
                hashes = transform(
                    starts,
                    lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
                )
                return self.merge(acc, hashes)

            chunk_starts = sequence(lit(1), num_shingles, lit(_SHINGLES_PER_CHUNK))
            return when(
                size(words) > 0, aggregate(chunk_starts, _empty_sketch(), merge_chunk)
            ).otherwise(_empty_sketch())

        return bind_once(
            extract_lowercase_words(text, NON_WHITESPACE_PATTERN), sketch_words
        )

    def merge(self, a: Column, b: Column) -> Column:
        """Return the sketch of the union of two shingle sets.

        Merging the sketches of chunks that overlap by ``shingle_words - 1`` words yields the sketch of the full text.
        """
        return F.slice(
            sort_array(array_union(_coalesce_sketch(a), _coalesce_sketch(b))), 1, self.k
        )

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by ``keys``, for example pages into a book or texts into a source.

        Each task keeps only its ``k`` smallest hashes per group before they are combined, so groups can be any size.
        """
        hashes = df.select(
            struct(*keys).alias("group"), explode_outer(sketch_col).alias("hash")
        ).distinct()
        rank = row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(col("place") <= self.k)
        merged = bottom_k.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("hashes")
        )
        return merged.select("group.*", col("hashes").alias(sketch_col))

    def distinct_shingles(self, a: Column) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash range that the sketch covers."""
        range_fraction = (get(a, self.k - 1).cast("double") + 2.0**63) / 2.0**64
        return coalesce(
            try_divide(lit(self.k - 1), range_fraction),
            size(_coalesce_sketch(a)).cast("double"),
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        a_hashes = self._comparable(a, b)
        b_hashes = self._comparable(b, a)
        jaccard = try_divide(
            size(array_intersect(a_hashes, b_hashes)),
            size(array_union(a_hashes, b_hashes)),
        )
        return coalesce(jaccard, lit(1.0))

    def containment(self, a: Column, b: Column) -> Column:
        """Estimate the fraction of the first text's shingles that occur in the second. Returns 1 if the first has none.

        Returns null if the first text is so much smaller that none of its hashes fall within the second sketch's range.
        """
        a_hashes = self._comparable(a, b)
        fraction = try_divide(
            size(array_intersect(a_hashes, _coalesce_sketch(b))), size(a_hashes)
        )
        return when(size(_coalesce_sketch(a)) == 0, 1.0).otherwise(fraction)

    def _comparable(self, a: Column, b: Column) -> Column:
        """Filter ``a`` to the hash range in which ``b`` contains every hash of its text."""
        return F.filter(
            _coalesce_sketch(a),
            lambda value: coalesce(value <= get(b, self.k - 1), lit(True)),
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _empty_sketch() -> Column:
    return array().cast("array<bigint>")


def _coalesce_sketch(sketch: Column) -> Column:
    return coalesce(sketch, _empty_sketch())
