"""Tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crosstide.llm.rows import read_corpus_table
from crosstide.scratch import materialize
from tests.faults import drop_shuffle_and_cache_blocks
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)


def test_every_stage_is_correct_after_executor_loss(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    columns = docs_df.columns
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_df = stage(spark, docs_df, data_dir)
        drop_shuffle_and_cache_blocks(spark)
        docs_df = materialize(stage_df)
        results.append(docs_df.collect())
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = results
    assert (
        set(raw) > set(non_toxic) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    dropped_by_label = Counter(
        labels.get(row.doc_id) for row in set(raw) - set(non_toxic)
    )
    assert (
        dropped_by_label[1] > sum(labels.values()) / 2
        and dropped_by_label[0] < len(labels) / 100
    )

    assert {row.doc_id for row in deduplicated} == {
        min_id for _, _, min_id in brute_force.simhash_components(non_toxic)
    }
    overlap = brute_force.find_contamination(
        deduplicated, read_corpus_table(spark, data_dir, "benchmark").collect()
    )
    assert {row.doc_id for row in decontaminated} == {
        doc_id for doc_id, _, n_hit, _ in overlap if not n_hit
    }

    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (decontaminated, mixed)
    )
    assert (
        words_after == pytest.approx(words_before, rel=0.05)
        and 1 < max(Counter(mixed).values()) <= 3
    )
    assert Counter(row[: len(columns)] for row in sharded) == Counter(map(tuple, mixed))
    assert {row.shard for row in sharded} == set(range(8))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [(None, 1), (9004, None), (9001, 0)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(
        spark, [(None, random_text(4, 10)), (1, None)], BENCHMARK_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/shards"])
    result = (
        spark.read.schema("doc_id long, text string, source string")
        .parquet(f"{tmp_path}/shards")
        .collect()
    )
    assert bool(result) == bool(rows) and {row[:3] for row in result} <= set(rows[:-1])
