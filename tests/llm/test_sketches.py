"""Tests comparing bottom-k sketches with exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from crosstide.llm.sketches import BottomKSketcher, to_hex
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def collect_estimates(spark, pairs, sketcher):
    pairs_df = table(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    sketched_df = pairs_df.select(
        "doc_id",
        sketcher.sketch("text").alias("a"),
        sketcher.sketch("source").alias("b"),
    )
    a, b = col("a"), col("b")
    estimates = (
        sketcher.resemblance(a, b),
        sketcher.containment(a, b),
        sketcher.distinct_shingles(a),
    )
    return [
        tuple(row) for row in sketched_df.orderBy("doc_id").select(*estimates).collect()
    ]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "B c d\te f g h i"),
        ("one two", "ONE  two"),
        ("x x x x x x x", "x x x x x"),
        (None, " "),
        ("word", None),
        (None, "word"),
    ]
    expected = [(0.4, 2 / 3, 3), (1, 1, 1), (1, 1, 1), (1, 1, 0), (0, 0, 1), (0, 1, 0)]
    assert collect_estimates(spark, pairs, BottomKSketcher()) == expected


def test_estimates_are_within_three_standard_errors_for_long_texts(spark):
    pairs = [
        (
            f"{random_text(1, n)} {random_text(2, 20_000 - n)}",
            f"{random_text(1, n)} {random_text(3, 6000)}",
        )
        for n in (0, 7000, 20_000)
    ]
    for (text_a, text_b), (resemblance, containment, count) in zip(
        pairs, collect_estimates(spark, pairs, BottomKSketcher(k=400))
    ):
        a, b = shingles(text_a), shingles(text_b)
        assert resemblance == pytest.approx(len(a & b) / len(a | b), abs=0.075)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.075)
        assert count == pytest.approx(len(a), rel=0.15)


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    sketcher = BottomKSketcher()
    words = random_text(5, 10_000).split()
    chunks = [(None, " ".join(words[n : n + 504])) for n in range(0, 10_000, 500)] + [
        (2, None)
    ]
    sketched_df = table(spark, chunks).withColumn("sketch", sketcher.sketch("text"))
    full_sketch = (
        table(spark, [(1, " ".join(words))]).select(sketcher.sketch("text")).first()[0]
    )
    assert dict(sketcher.merge_groups(sketched_df, ["doc_id"]).collect()) == {
        None: full_sketch,
        2: [],
    }
    assert full_sketch == sorted(set(full_sketch)) and len(full_sketch) == sketcher.k


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
def test_edge_case_fingerprints_match_iff_shingles_match(spark, rows):
    actual = (
        with_conflicting_columns(table(spark, rows))
        .select("text", to_hex(BottomKSketcher().sketch("text")))
        .collect()
    )
    assert len(actual) == len(rows)
    assert all(
        (fingerprint_a == fingerprint_b) == (shingles(a) == shingles(b))
        for a, fingerprint_a in actual
        for b, fingerprint_b in actual
    )
    assert all(
        len(fingerprint) == 16 * min(len(shingles(text)), 128)
        for text, fingerprint in actual
    )
