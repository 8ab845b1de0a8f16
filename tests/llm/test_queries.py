"""Tests comparing the built-in corpus queries on the provided datasets with brute force or held-out labels."""

import os
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from crosstide.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_parquet_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(folder):
    return sorted(read_parquet_rows(folder, "documents", "doc_id", "text", "source"))


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(read_parquet_rows(folder, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    confusion_matrix = Counter(
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    precision, recall = (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[error])
        for error in ((1, 0), (0, 1))
    )
    assert precision > 0.9 and recall > 0.7


def test_benchmark_overlap(spark, folder, docs):
    overlap = brute_force.find_contamination(
        docs, read_parquet_rows(folder, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(ids), digest(sorted(map(str, ids))), bool(ids))
        for *counts, ids in overlap
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, folder), expected)
    assert_same_rows(
        run_duckdb_query(
            queries_sql.BENCHMARK_OVERLAP_SQL, folder, ["documents", "benchmark"]
        )[1],
        expected,
    )


def test_source_mix(spark, folder, docs):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        by_source[row.source].append(row)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        sum(len(text.encode().split()) for _, text, _ in docs)
    )
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, 1 + min(row.copies for row in rows)
        )


def test_shard_manifest(spark, folder, docs):
    sizes = [len(text.encode()) + 1 for _, text, _ in docs]
    shards = [
        int((end - size / 2) * 8 / sum(sizes))
        for size, end in zip(sizes, accumulate(sizes))
    ]
    expected = [
        (
            doc_id,
            sizes[n],
            zlib.crc32(text.encode()),
            "bytes",
            shards[n],
            n - shards.index(shards[n]),
            None,
        )
        for n, (doc_id, text, _) in enumerate(docs)
    ]
    assert_same_rows(queries.shard_manifest(spark, folder), expected)


def test_repeated_passages(spark, folder, docs):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force.remove_duplicate_spans(
            docs, 400
        )
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, _, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_simhash_groups(spark, folder, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in brute_force.simhash_components(docs)
    ]
    assert_same_rows(queries.simhash_groups(spark, folder), expected)


def test_token_record_checksums(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text, _ in docs
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]
    assert_same_rows(queries.token_record_checksums(spark, folder), expected)
