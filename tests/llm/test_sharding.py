"""Tests for assigning rows to contiguous shards balanced by byte size."""

from collections import Counter

import pytest

from crosstide.llm.sharding import assign_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_assigns_row_to_shard_containing_its_midpoint(spark):
    # Sizes 4, 1, 5, 2 and 6 total 18 bytes, with shard boundaries at 6 and 12. The midpoints are 2, 4.5, 7.5, 11 and 15.
    rows = [(1, "abc"), (2, None), (3, "éé"), (4, "a"), (5, "abcde")]
    sharded_df = assign_shards(table(spark, rows), 3).select(
        "doc_id", "size", "shard", "slot"
    )
    assert to_sorted_tuples(sharded_df.collect()) == [
        (1, 4, 0, 0),
        (2, 1, 0, 1),
        (3, 5, 1, 0),
        (4, 2, 1, 1),
        (5, 6, 2, 0),
    ]


def test_shards_are_contiguous_and_balanced_with_many_duplicate_rows(spark):
    rows = [(n, random_text(n, n % 23)) for n in range(400)] + [
        (200, random_text(0, 11))
    ] * 200
    sharded = assign_shards(table(spark, rows), 8).orderBy("shard", "slot").collect()
    sizes = [
        sum(row.size for row in sharded if row.shard == shard) for shard in range(8)
    ]
    counts = Counter(row.shard for row in sharded)

    assert [row.doc_id for row in sharded] == sorted(doc_id for doc_id, _ in rows)
    assert [row.slot for row in sharded] == [
        slot for shard in range(8) for slot in range(counts[shard])
    ]
    assert all(
        abs(size - sum(sizes) / 8) <= max(row.size for row in sharded) for size in sizes
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, make_edge_case_documents())), 40
    )
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name not in ("Size", "shard", "slot")
    ]
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        *passthrough_columns,
        "size",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(
        make_edge_case_documents()
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) and all(
        0 <= row.shard < 40 for row in rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)
