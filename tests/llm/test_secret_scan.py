"""Tests for the trigram queries used by the indexed secret scan. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from crosstide.llm.trigrams import MATCH_ALL, trigram_query
from tests.llm.corpus import table


def get_trigram_clauses(pattern):
    return sorted(" ".join(sorted(clause)) for clause in trigram_query(pattern))


def test_query_handles_literals_alternation_and_optional_parts():
    assert get_trigram_clauses("AKIA[A-Z0-9]+") == ["aki kia"]
    assert get_trigram_clauses(r"(token|api_?key)\s*=") == [
        "_ke api i_k key pi_",
        "api ike key pik",
        "ken oke tok",
    ]
    assert get_trigram_clauses("ab[cd].*(xyz)+") == ["abc xyz", "abd xyz"]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]+", "abc|d", "(abc)*", r"\p{L}abc", "[a[bc]]de", "[^a]bc", "(?iu)key"],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


regex_strategy = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}"]),
        inner,
        inner,
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None)
@given(regex_strategy, st.data())
def test_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern), alphabet="abcBé")).lower()
    assert any(
        all(trigram in text for trigram in clause) for clause in trigram_query(pattern)
    )
