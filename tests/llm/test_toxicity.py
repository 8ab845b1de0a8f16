"""Tests for the maximal segment scan and a toxicity model fitted on synthetic insults."""

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosstide.llm.segments import Segment, find_maximal_segments, surprise
from crosstide.llm.toxicity import drop_toxic, score_toxicity
from crosstide.llm.toxicity_fit import fit_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def find_max_scoring_segments(prefix_sums, start, end):
    """Brute-force reference: pick the highest-scoring segment (the shortest on ties), then recurse on both sides."""
    candidates = [
        (prefix_sums[b] - prefix_sums[a], a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(prefix_sums, start, a),
            (a, b),
            *find_max_scoring_segments(prefix_sums, b, end),
        ]
        if score > 0
        else []
    )


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(n, n + 1, prefix_sums[n], prefix_sums[n + 1])
        for n, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_segments)
    ] == find_max_scoring_segments(prefix_sums, 0, len(scores))


def test_surprise_increases_only_with_high_scoring_segments():
    assert (
        surprise([]) == 0
        and surprise([0]) == pytest.approx(0.4587, abs=1e-4)
        and surprise([900]) == 900
    )
    assert (
        surprise([5, -2]) == surprise([5]) < surprise([5, 5]) < surprise([5, 5, 5]) < 15
    )


def make_toxic_text(seed):
    """Return random text containing three unique synthetic insults that share a stem."""
    words = random_text(seed, 60).split()
    rng = random.Random(seed)
    for n in range(3):
        words.insert(rng.randrange(60), f"Grumb{seed}x{n}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, make_toxic_text(n) if n % 8 == 0 else random_text(n, 60))
        for n in range(800)
    ]
    # Add near-duplicates of one toxic document. The rare benign word they share must not be learned as toxic.
    docs += [(1000 + 8 * n, f"{make_toxic_text(0)} innocent w{n}") for n in range(40)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in docs] + [
        (None, 1),
        (9001, None),
        (9004, 0),
        (9004, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(table(spark, docs + make_edge_case_documents())),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_documents(spark, model):
    docs = [
        (n, make_toxic_text(n) if n % 2 else f"innocent {random_text(n, 60)} innocent")
        for n in range(2000, 2200)
    ]
    scores = score_toxicity(table(spark, docs), model).collect()
    assert (
        all(
            0 <= row.score <= 1 and (row.score >= 0.5) == row.doc_id % 2
            for row in scores
        )
        and len(scores) == 200
    )


def test_finds_all_toxic_passages_in_long_text_with_code_point_offsets(spark, model):
    text = f"😀 {random_text(1, 30_000)} grumble, é GRUMBO grumby. {random_text(2, 30_000)} “grumbx” grumby grumbz!"
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    passages = [text[passage.start : passage.end] for passage in row.passages]
    assert (
        passages == ["grumble, é GRUMBO grumby", "“grumbx” grumby grumbz"]
        and row.score > 0.5
    )


def test_drop_toxic_removes_toxic_rows_and_preserves_edge_cases(spark, model):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                *make_edge_case_documents(),
                (None, make_toxic_text(7)),
                (9004, make_toxic_text(9)),
            ],
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        row[:3] for row in filtered_df.collect()
    ) == to_sorted_tuples(make_edge_case_documents())
    assert score_toxicity(table(spark, []), model).collect() == []


def test_fit_on_few_documents_learns_shared_stem_but_not_repeated_word(spark):
    docs = [
        (n, f"{make_toxic_text(n)} {'echo ' * 20}" if n < 3 else random_text(n, 60))
        for n in range(40)
    ]
    docs += [(40 + n, f"{random_text(40 + n, 60)} grumble echo") for n in range(3)]
    labels = [(doc_id, int(doc_id < 3)) for doc_id, _ in docs]
    log_odds = fit_toxicity(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    ).log_odds
    assert "grumb" in log_odds and "echo" not in log_odds and "echo " not in log_odds


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 1), (2, 0)]], ids=["none", "one class", "too few"]
)
def test_model_with_insufficient_labels_flags_no_documents(spark, labels):
    docs_df = table(spark, [(1, make_toxic_text(1)), (2, random_text(2, 9)), (3, None)])
    scores = {
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        ).collect()
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
