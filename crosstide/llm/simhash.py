"""Near-duplicate removal by SimHash: Charikar, *Similarity Estimation Techniques from Rounding Algorithms*, 2002."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from crosstide.llm.pigeonring import PigeonringConfig, link_fingerprints
from crosstide.llm.rows import pack_rows, row_key, unpack_rows
from crosstide.llm.text import null_to_empty
from crosstide.operators.components import connected_components
from crosstide.operators.joins import join_lookup
from crosstide.scratch import checkpoint

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint. Each bit is set if it is set in more than half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are joined with spaces and hashed with XXH64,
    including duplicates. A text shorter than a shingle counts as one shingle. A null text or one with no words yields 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs the same as one document.
    Texts with no words have fingerprint 0 and are linked like any other. Rows that share an id are each grouped by
    their own text. Null ids are ignored when taking the minimum, so ``component_id`` is null only if every id in the
    group is null. Empty input yields empty output, and extra columns are ignored.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    component_ids = _min_per_component(
        fingerprints, col("doc_id"), config
    ).withColumnRenamed("least", "component_id")
    return join_lookup(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep the row with the lowest id in each of the :func:`near_duplicate_groups`, unchanged. Content breaks ties."""
    key = row_key(docs)
    fingerprints = checkpoint(
        docs.select(
            "doc_id",
            key.alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    keys_to_keep = (
        _min_per_component(
            fingerprints, struct(isnull("doc_id"), "doc_id", "key"), config
        )
        .select("least.key")
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs, key=key)
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, config: PigeonringConfig
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``value`` in its connected component, as ``least``."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    roots = connected_components(link_fingerprints(distinct, config)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_per_root = with_roots.groupBy("root").agg(F.min("least").alias("least"))
    return join_lookup(with_roots.drop("least"), min_per_root, ["root"]).drop("root")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_hashes += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_hashes), signed=True)
