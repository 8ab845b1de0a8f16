"""Tests for global ranks, prefix sums and lag/lead values across partitions."""

from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from crosstide.llm.prefix_sums import (
    with_global_rank,
    with_neighbors,
    with_exclusive_prefix_sum,
)
from tests.llm.corpus import table

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = pa.schema({"group": pa.string(), "value": pa.int64()})


def test_ranks_sums_and_neighbors_match_sequential_reference(spark):
    rows = [(None, 1), (None, 2), *(("hot", n) for n in range(400)), ("last", 7)]
    ranked_df = with_global_rank(table(spark, rows, SCHEMA), ["group", "value"])
    summed_df = with_exclusive_prefix_sum(
        with_exclusive_prefix_sum(ranked_df, "value", "overall"),
        "value",
        "in_group",
        ["group"],
    )
    actual = with_neighbors(summed_df, col("value")).orderBy("rank").collect()

    values = [value for _, value in rows]
    groups = [
        [value for _, value in group_rows]
        for _, group_rows in groupby(rows, lambda row: row[0])
    ]
    assert [(row.rank, row.value) for row in actual] == list(enumerate(values))
    assert [row.overall for row in actual] == list(accumulate(values[:-1], initial=0))
    assert [row.in_group for row in actual] == [
        total for group in groups for total in accumulate(group[:-1], initial=0)
    ]
    assert [(row.previous, row.next) for row in actual] == list(
        zip([None, *values], [*values[1:], None])
    )


def test_identical_rows_are_distributed_across_partitions(spark):
    ranked = with_global_rank(
        table(spark, [("same", 1)] * 300, SCHEMA), ["group", "value"]
    ).collect()
    assert (
        sorted(row.rank for row in ranked) == list(range(300))
        and len({row.part for row in ranked}) == 3
    )
