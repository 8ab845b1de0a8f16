"""Tests comparing prefix doubling and substring deduplication with a brute-force count of every window."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from crosstide.llm.prefix_doubling import find_tied_suffixes
from crosstide.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SYMBOLS_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "index": pa.int32(),
        "reach": pa.int32(),
        "phrase": pa.binary(),
    }
)


def removed(spark, docs, *dedup_args):
    rows = remove_repeated_substrings(
        with_conflicting_columns(table(spark, docs)), *dedup_args
    ).collect()
    return to_sorted_tuples(
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in rows
    )


def test_ranks_order_tied_suffixes_and_omit_only_unique_suffixes(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=150)) for _ in range(4)]
    suffixes = {
        (chunk, n): text[n : n + 11]
        for chunk, text in enumerate(texts)
        for n in range(len(text))
    }
    symbols = [
        (*position, len(suffix), suffix[0].encode())
        for position, suffix in suffixes.items()
    ]
    ranks = {
        (row.chunk, row["index"]): row.rank
        for row in find_tied_suffixes(table(spark, symbols, SYMBOLS_SCHEMA)).collect()
    }

    counts = Counter(suffixes.values())
    assert (
        all(
            counts[suffix] == 1
            for position, suffix in suffixes.items()
            if position not in ranks
        )
        and len(ranks) < 300
    )
    ranked = sorted(
        {
            (rank, suffixes[position])
            for position, rank in ranks.items()
            if len(suffixes[position]) == 11
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(ranked, ranked[1:]))


def test_length_threshold_is_inclusive_and_matches_do_not_span_documents(spark):
    passage = random_text(1, 200)[:400]
    split_passage = random_text(2, 200)[:400]
    docs = [
        (1, f"é{passage}<"),
        (2, f"{passage}>>"),
        (3, f"[{passage[:-1]}]"),
        (4, split_passage[:200]),
        (5, split_passage[200:]),
    ]
    docs += [(6, split_passage), (7, "z" * 400), (8, "(" + "y" * 401)]
    spans = [spans for _, _, spans, _ in removed(spark, docs)]
    assert spans == [[(2, 402)], [(0, 400)], [], [], [], [], [], [(1, 402)]]


@pytest.mark.parametrize(("window", "chunk_bytes"), [(16, 50), (61, 97), (400, 1000)])
def test_matches_brute_force(spark, window, chunk_bytes):
    rng = random.Random(window)
    source_text = "".join(rng.choices("ab é", k=6 * window)) + "abc" * window

    def sample_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.randrange(window // 2, 3 * window // 2)
        ] + rng.choice(["", "x", "ab"])

    docs = [
        (n, "".join(sample_excerpt() for _ in range(n % 5))) for n in range(40)
    ] + make_edge_case_documents()
    docs += [(50, random_text(9, 500))] * 2 + [(51, random_text(9, 300) + "!")]
    assert removed(spark, docs, window, chunk_bytes) == to_sorted_tuples(
        brute_force.remove_duplicate_spans(docs, window)
    )


def test_passage_below_threshold_is_removed_only_when_context_matches(spark):
    # Every document contains the passage, so its core has far more variants than a single task handles.
    rng = random.Random(5)
    passage = random_text(7, 20)[:57]
    docs = [
        (n, passage.join("".join(rng.choices("abcdefg", k=6)) for _ in range(2)))
        for n in range(900)
    ]
    expected = list(brute_force.remove_duplicate_spans(docs, 61))
    assert 50 < sum(not spans for _, _, spans, _ in expected) < 850
    assert removed(spark, docs, 61) == to_sorted_tuples(expected)


def test_handles_empty_input_and_rejects_window_below_minimum(spark):
    assert removed(spark, []) == []
    with pytest.raises(ValueError):
        removed(spark, [], 15)
