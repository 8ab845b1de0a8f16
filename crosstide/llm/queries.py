"""Predefined corpus reports. Each takes a Spark session and the directory containing the corpus tables.

Each report applies one operator, with its production settings, to a full table. Large outputs are reduced to counts
and digests so that runs or corpus releases can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from crosstide.llm.decontamination import detect_contamination
from crosstide.llm.mixing import cyclic_weights, mix_report
from crosstide.llm.prefix_sums import with_exclusive_prefix_sum
from crosstide.llm.rows import read_corpus_table
from crosstide.llm.sharding import assign_shards, stored_size
from crosstide.llm.simhash import near_duplicate_groups
from crosstide.llm.suffix_dedup import remove_repeated_substrings
from crosstide.llm.text import null_to_empty
from crosstide.llm.token_records import read_token_records, write_token_records
from crosstide.llm.toxicity import score_toxicity
from crosstide.llm.toxicity_fit import fit_toxicity
from crosstide.scratch import checkpoint, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held-out test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged passages. Held-out labels are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _listed(col("passages"), "start", "end").alias("passages"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by ten-word benchmark windows, with a count and digest of matched items."""
    contamination = detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        col("n_words").cast("long"),
        col("n_hit").cast("long"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_report(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight byte-balanced shards, without shuffling the text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(null_to_empty("text").cast("binary"))
    entries = docs.select(
        "doc_id", stored_size().alias("size"), checksum.alias("text_crc32")
    )
    sharded = assign_shards(
        entries, NUM_SHARDS, col("size"), [col(name) for name in entries.columns]
    )
    # Shards are balanced by bytes, so a document's shard for a different shard count can't be derived from its id.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report each document's removed bytes and a digest of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        col("n_bytes").cast("long"),
        (col("n_bytes") - length("kept")).cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by SimHash fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_record_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token records, then read back each document's start offset and token id checksum.

    The vocabulary is loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    dataset_path = new_scratch_path(spark, "token-records")
    write_token_records(
        read_corpus_table(spark, data_dir, "documents"),
        dataset_path,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    records = read_token_records(spark, dataset_path).withColumnRenamed(
        "offset", "rank"
    )
    checksums = checkpoint(records.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return with_exclusive_prefix_sum(checksums, "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _listed(spans: Column, *fields: str) -> Column:
    """Format ``spans`` as a comma-separated string, joining each span's ``fields`` with colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
