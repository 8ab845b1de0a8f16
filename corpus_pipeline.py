"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crosstide.llm.decontamination import decontaminate
from crosstide.llm.mixing import cyclic_weights, mix
from crosstide.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, training_labels
from crosstide.llm.rows import read_corpus_table
from crosstide.llm.sharding import assign_shards
from crosstide.llm.simhash import drop_near_duplicates
from crosstide.llm.toxicity import drop_toxic
from crosstide.llm.toxicity_fit import fit_toxicity
from crosstide.scratch import materialize
from crosstide.session import build_session

# Cap Arrow batches by bytes: document lengths vary too much for a row limit alone to bound the batch size.
SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "32m"}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking SimHash fingerprints within a Hamming distance of 3."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count."""
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards balanced by byte size, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the output as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args(argv)
    sharded_docs = run(build_session("corpus pipeline", settings=SETTINGS), args.tables)
    sharded_docs.sortWithinPartitions("shard", "slot").write.parquet(
        args.target, partitionBy="shard"
    )


if __name__ == "__main__":
    main()
