"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# Column names that collide with the operators' own columns, plus some that need escaping.
CONFLICTING_COLUMNS = """row key Size rank part count score spans words window shard slot fingerprint toxic weight copies digest
    first before order_0 _carry rules result a.b `c`""".split()


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame from tuples. Omitted trailing fields are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed, num_words, vocabulary=2000):
    """Return ``num_words`` random words sampled from a synthetic vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents():
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate id."""
    return [
        (9001, None, "odd"),
        (9002, "", None),
        (9003, " \t\n", "odd"),
        (None, random_text(1, 30), None),
        (None, None, None),
        (9004, random_text(2, 40), "odd"),
        (9004, random_text(2, 40), "odd"),
        (9004, random_text(3, 40), ""),
        (-5, "Ünï 😀 ÇÖDÉ\x00 ΣΊΣΥΦΟΣ\u00a0K", "Ödd"),
        (2**63 - 1, random_text(4, 60_000), "odd"),
    ]


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)
