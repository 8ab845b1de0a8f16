"""Tests for per-source targets, epochs and weighted sampling in data mixing."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from crosstide.llm.mixing import MixSettings, cyclic_weights, mix, mix_report
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def make_ten_word_documents(counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, random_text(n, 10), source) for n, source in enumerate(sources)]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark, make_ten_word_documents({"b": 2, None: 1, "Z": 1, "é": 1, "": 1})
    )
    assert dict(cyclic_weights(docs_df, (1, 2, 3)).collect()) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1,200 words, c is capped at 60. Redistributing gives b 570, above its cap of 450. The other two split 690 equally.
    rows = make_ten_word_documents({"a": 80, "b": 15, "c": 2, None: 23})
    docs_df = table(spark, rows)
    weights_df = cyclic_weights(docs_df, (1, 2, 3))
    report = mix_report(docs_df, weights_df).collect()

    assert {row.source: (row.source_size, row.target) for row in report} == {
        "a": (800, 345),
        "b": (150, 450),
        "c": (20, 60),
        None: (230, 345),
    }
    assert Counter((row.source, row.copies) for row in report) == {
        ("a", 0): 45,
        ("a", 1): 35,
        ("b", 3): 15,
        ("c", 3): 2,
        (None, 1): 11,
        (None, 2): 12,
    }
    mixed = mix(docs_df.repartition(2), weights_df).collect()
    assert to_sorted_tuples(mixed) == to_sorted_tuples(
        rows[row.doc_id] for row in report for _ in range(row.copies)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    bucket = col("doc_id") % 4
    quality = (
        when(bucket == 0, 3.0).when(bucket == 1, 1.0).when(bucket == 2, float("nan"))
    )
    settings = MixSettings(share=0.03, quality=lambda: quality)
    sampled_df = mix(
        table(spark, make_ten_word_documents({"a": 12_000})),
        table(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
        settings,
    )
    counts = Counter(row.doc_id % 4 for row in sampled_df.collect())
    assert (
        counts.total() == 360
        and set(counts) == {0, 1}
        and 2.2 < counts[0] / counts[1] < 3.8
    )


def test_handles_edge_case_rows_conflicting_columns_and_missing_weights(
    spark, skew_joins
):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    weights_df = table(
        spark, [("odd", 1.0), (None, 1.0), ("", None), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    report = mix_report(docs_df, weights_df).collect()

    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert to_sorted_tuples(row[:2] for row in report) == to_sorted_tuples(sizes)
    assert {
        row.copies for row in report if not row.size or row.source in ("", "Ödd")
    } == {0}
    assert [row.taken for row in report if row.source is None and row.size] == [90]
    mixed_df = mix(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.count() == sum(
        row.copies for row in report
    )


def test_handles_empty_input(spark):
    docs_df = table(spark, [])
    assert mix_report(docs_df, cyclic_weights(docs_df, (1, 2))).collect() == []
