"""Extract the trigrams that a text must contain to match a regular expression.

Based on Cox, *Regular Expression Matching with a Trigram Index*, 2012. A query is an OR of clauses, and each clause is
an AND of lowercase ASCII trigrams. A query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser as syntax

TrigramQuery = frozenset[frozenset[str]]

# A single empty clause, which matches every text.
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

# Limit on the expansions of a subpattern and the clauses of a query. Above it, fall back to a looser condition.
_MAX_ALTERNATIVES = 64
_MAX_CLASS_SIZE = 8
# Syntax that Python and Spark treat differently: class set operations, octal escapes, free spacing and Unicode case
# folding.
_JAVA_ONLY_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\0|\(\?[a-zA-Z]*[xu]")


def trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a pattern, or :data:`MATCH_ALL` if it has no required trigram or uses Java-only syntax."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return all strings that a sequence of nodes can match (None if there are too many) and its trigram query."""
    expansions, is_exact, query = {""}, True, MATCH_ALL
    for opcode, argument in nodes:
        strings, node_query = _analyze_node(opcode, argument)
        if strings is not None and len(expansions) * len(strings) <= _MAX_ALTERNATIVES:
            expansions = {left + right for left in expansions for right in strings}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(expansions)), node_query
            )
            expansions, is_exact = strings or {""}, False
    return expansions if is_exact else None, _and_queries(
        query, _query_from_strings(expansions)
    )


def _analyze_node(
    opcode: int, argument: object
) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, argument)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_char_class(argument), MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        strings, queries = zip(*map(_analyze_sequence, argument[-1]))
        return None if None in strings else set().union(*strings), _simplify_query(
            frozenset().union(*queries)
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        strings, query = _analyze_sequence(body)
        is_optional = (min_repeats, max_repeats) == (0, 1) and strings is not None
        return strings | {""} if is_optional else None, (
            query if min_repeats else MATCH_ALL
        )
    return None, MATCH_ALL


def _expand_char_class(members: Iterable[tuple]) -> set[str] | None:
    """Return the lowercased characters of a small, printable ASCII character class, or None for any other class."""
    code_points: set[int] = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if low < ord(" ") or high > ord("~"):
            return None
        code_points.update(range(low, high + 1))
    return (
        {chr(code).lower() for code in code_points}
        if len(code_points) <= _MAX_CLASS_SIZE
        else None
    )


def _query_from_strings(strings: set[str]) -> TrigramQuery:
    return _simplify_query(
        frozenset(
            frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
        )
    )


def _and_queries(a: TrigramQuery, b: TrigramQuery) -> TrigramQuery:
    if len(a) * len(b) > _MAX_ALTERNATIVES:
        return max(a, b, key=lambda query: min(map(len, query)))
    return _simplify_query(frozenset(left | right for left in a for right in b))


def _simplify_query(query: TrigramQuery) -> TrigramQuery:
    """Drop redundant clauses, i.e. those that are strict supersets of another clause."""
    return frozenset(
        clause for clause in query if not any(other < clause for other in query)
    )
