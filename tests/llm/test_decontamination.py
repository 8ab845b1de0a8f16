"""Tests comparing the prefix-filtered join with a brute-force scan of every window."""

import math
from fractions import Fraction

import pytest

from crosstide.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    decontaminate,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def test_overlapping_windows_count_each_word_once(spark):
    items = [(7, "one two three four"), (30, "Three, four; FIVE"), (4, "Étoile")]
    docs = [
        (1, "zero ONE two-three_four five six"),
        (2, "one two four three"),
        (3, "étoile Étoile!"),
    ]
    result_df = detect_contamination(
        table(spark, docs),
        table(spark, items, BENCHMARK_SCHEMA),
        MatchConfig(window_words=3, shingle_words=2),
    )
    assert to_sorted_tuples(result_df.collect()) == [
        (1, 7, 5, [7, 30], [(1, 4), (2, 5), (3, 6)]),
        (2, 4, 0, [], []),
        (3, 2, 1, [4], [(1, 2)]),
    ]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(broadcast_bytes=0)],
    ids=["broadcast", "shuffled"],
)
def test_matches_brute_force_on_repetitive_and_edge_case_rows(
    spark, skew_joins, matching
):
    # With a two-word vocabulary, nearly every shingle is a candidate but few candidates match.
    docs = [
        (n, random_text(n, n, vocabulary=2), "a") for n in range(60)
    ] + make_edge_case_documents()
    items = [(n, random_text(-n, n, vocabulary=2)) for n in range(6, 16)]
    items += [
        (20, random_text(4, 12)),
        (20, random_text(4, 12)),
        (None, random_text(2, 10)),
        (21, None),
        (22, "?!"),
        (23, "😀"),
    ]
    items += [(24, random_text(1, 2))]
    docs_df = with_conflicting_columns(table(spark, docs))
    benchmark_df = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))

    expected = list(brute_force.find_contamination(docs, items))
    assert to_sorted_tuples(
        row[:4]
        for row in detect_contamination(docs_df, benchmark_df, matching).collect()
    ) == to_sorted_tuples(expected)
    clean_df = decontaminate(docs_df, benchmark_df, matching)
    assert clean_df.columns == docs_df.columns
    expected_clean = [doc for doc, (_, _, n_hit, _) in zip(docs, expected) if not n_hit]
    assert to_sorted_tuples(row[:3] for row in clean_df.collect()) == to_sorted_tuples(
        expected_clean
    )


def test_lower_containment_threshold_detects_edited_copies(spark):
    item = random_text(1, 40).split()
    edits = [
        item[:20] + ["changed"] + item[21:],
        item[:15] + ["two", "more"] + item[15:],
        item[:9] + item[10:],
    ]
    edits += [item[:25] + random_text(2, 15).split(), item[20:] + item[:20]]
    docs_df = table(spark, [(n, " ".join(words)) for n, words in enumerate(edits)])
    benchmark_df = table(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    fuzzy_config = MatchConfig(window_words=None, min_containment=0.8, max_shift=2)
    assert {
        row.doc_id
        for row in decontaminate(docs_df, benchmark_df, fuzzy_config).collect()
    } == {3, 4}


@pytest.mark.parametrize(
    ("share", "shift", "broadcast_bytes"),
    [("0.7", 0, 1 << 20), ("0.8", 1, 0), ("1", 2, 1 << 20)],
)
def test_prefix_filter_keeps_all_fuzzy_matches(spark, share, shift, broadcast_bytes):
    docs = [(n, random_text(n, n, vocabulary=3)) for n in range(50)]
    items = [(n, random_text(100 + n, n, vocabulary=3)) for n in (5, 6, 8, 11, 14)] + [
        (0, "w0 w1 w2 w0 w1 unseen")
    ]
    config = MatchConfig(None, 2, float(share), shift, broadcast_bytes)
    expected = []
    for doc_id, text in docs:
        matches = set()
        for item_id, item in items:
            min_matches = math.ceil(Fraction(share) * (len(item.split()) - 1))
            spans = brute_force.find_fuzzy_matches(
                text.split(), item.split(), 2, min_matches, shift
            )
            matches.update((item_id, span) for span in spans)
        expected.append(
            (
                doc_id,
                sorted({item_id for item_id, _ in matches}),
                sorted({span for _, span in matches}),
            )
        )
    result_df = detect_contamination(
        table(spark, docs), table(spark, items, BENCHMARK_SCHEMA), config
    )
    assert sorted(result_df.select("doc_id", "item_ids", "spans").collect()) == expected
    assert 0 < sum(bool(spans) for *_, spans in expected) < len(docs)


@pytest.mark.parametrize(
    "setting", [{"window_words": 0}, {"min_containment": 0}, {"max_shift": -1}]
)
def test_rejects_invalid_match_config(setting):
    with pytest.raises(ValueError):
        MatchConfig(**setting)


def test_handles_empty_documents_or_benchmark(spark):
    docs, items = [(1, "some words")], [(1, "words")]
    assert detect_contamination(
        table(spark, docs), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, 2, 0, [], [])]
    assert (
        detect_contamination(
            table(spark, []), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
