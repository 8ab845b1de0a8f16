"""Tests for tokenization, record serialization and round-tripping of token ids."""

import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from crosstide.llm.token_records import (
    CorruptRecordError,
    serialize_record,
    read_record,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from crosstide.llm.tokenizing import CachingEncoder
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ7 \n\t'.éíà×Яω語😀\x00\x1c\x85\xa0\u2003\u3000\u1680",
    "'s",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]


def get_vocabulary_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = CachingEncoder(Path(get_vocabulary_path(name)).read_text(), {})

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_same_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_same_ids()


def test_long_pieces_are_not_cached():
    cache = {}
    CachingEncoder(Path(get_vocabulary_path()).read_text(), cache).encode(
        pa.array(["short " + "語" * 1000])
    )
    assert list(cache) == [b"short"]


def test_detects_corrupted_or_truncated_records():
    record = serialize_record(-7, np.array([1, 70_000], "<u4"))
    doc_id, ids = read_record(io.BytesIO(record))
    assert (doc_id, ids.tolist(), len(record), record[:8]) == (
        -7,
        [1, 70_000],
        34,
        bytes([18, 0, 0, 0, 0, 0, 0, 0]),
    )
    for n in range(len(record)):
        for corrupted in (
            record[:n],
            record[:n] + bytes([record[n] ^ 1]) + record[n + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(io.BytesIO(corrupted))


def test_dataset_round_trips_in_order_and_shuffled(spark, tmp_path, many_partitions):
    docs = [(n, random_text(n, n)) for n in range(100)] + make_edge_case_documents()
    output_dir = str(tmp_path)
    write_token_records(
        with_conflicting_columns(table(spark, docs)),
        output_dir,
        get_vocabulary_path(),
        end_id=2,
    )
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "records" / "part-000000-lost.rec").write_bytes(b"half a record")

    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in docs
    ]
    rows = read_token_records(spark, output_dir).orderBy("part", "offset").collect()
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc[0] for doc in docs if doc[0] is not None
    ) + [None, None]
    assert len({row.part for row in rows}) > 1

    shuffled, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed_rows
        and other_seed_rows != shuffled != rows
        and to_sorted_tuples(shuffled) == to_sorted_tuples(rows)
    )


@pytest.mark.parametrize(
    "spelled", [os.path.relpath, "file:{}".format], ids=["relative", "with a scheme"]
)
def test_writes_records_next_to_index_for_relative_paths_and_uris(
    spark, tmp_path, spelled
):
    output_dir = tmp_path / "100% é tokens"
    write_token_records(
        table(spark, [(1, "text")]),
        spelled(output_dir),
        get_vocabulary_path(),
        end_id=2,
    )
    assert sorted(path.name for path in output_dir.iterdir()) == ["index", "records"]
    assert [
        row.doc_id for row in read_token_records(spark, spelled(output_dir)).collect()
    ] == [1]


def test_empty_dataset_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_token_records(
        table(spark, []), str(tmp_path), get_vocabulary_path(), end_id=2
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_records(
            table(spark, [(1, "text")]), str(tmp_path), get_vocabulary_path(), end_id=2
        )
