"""Tests comparing SimHash fingerprints and pigeonring search with a brute-force all-pairs reference."""

import random
from itertools import combinations_with_replacement

import pytest

from crosstide.llm.pigeonring import PigeonringConfig, _assign_tiles, link_fingerprints
from crosstide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from crosstide.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(3, 7, 6),
        PigeonringConfig(5, 9, 4),
        PigeonringConfig(0, 1, 1),
    ],
    ids=str,
)
def test_every_distribution_of_differing_bits_has_matching_key_and_viable_chain(ring):
    def is_viable(diff_bits, start):
        chains = (
            diff_bits & ring.mask(start, range(length))
            for length in range(ring.segments)
        )
        return all(
            chain.bit_count() <= ring.budget(length)
            for length, chain in enumerate(chains)
        )

    keys = ring.keys()
    for segments in combinations_with_replacement(
        range(ring.segments), ring.max_distance
    ):
        diff_bits = 0
        for segment in segments:
            unset_bits = ring.mask(segment, [0]) & ~diff_bits
            diff_bits |= unset_bits & -unset_bits
        assert any(
            not diff_bits & mask and is_viable(diff_bits, start) for start, mask in keys
        )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(block_rows=20),
        PigeonringConfig(block_rows=2),
    ],
    ids=["whole", "tiled", "split"],
)
def test_connected_components_match_brute_force(spark, ring):
    rng = random.Random(1)
    # A random walk that flips up to four bits per step, plus a dense cluster that differs only in the low 24 bits.
    values = [rng.getrandbits(64)]
    for _ in range(250):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = {*values, *(2**63 + rng.getrandbits(24) for _ in range(250))}

    signed_df = table(
        spark, [(value - (value >> 63 << 64),) for value in values]
    ).selectExpr("doc_id fingerprint")
    roots = {
        node % 2**64: root % 2**64
        for node, root in connected_components(
            link_fingerprints(signed_df, ring)
        ).collect()
    }
    components = {
        frozenset(value for value in values if roots.get(value, value) == root)
        for root in values - set(roots)
    }
    assert components == brute_force.find_connected_components(values)


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "shiftrightunsigned(xxhash64(id), 32) AS fingerprint"
    )
    tile_counts_df = (
        _assign_tiles(skewed_df, PigeonringConfig()).groupBy("tile").count()
    )
    assert (
        tile_counts_df.selectExpr("sum(count * (count - 1))").first()[0]
        < 20_000**2 / 20
    )


def test_grouping_and_deduplication_match_brute_force_on_duplicate_and_edge_case_rows(
    spark, skew_joins
):
    docs = [
        (n, f"{random_text(n % 3, 900).upper()} tail{n}", "a") for n in range(30)
    ] + [(40, "Two words", "a")] * 20
    docs += [(None, "two\x0bWORDS", "b"), (41, "one", "b"), *make_edge_case_documents()]
    docs_df = with_conflicting_columns(table(spark, docs))
    expected = list(brute_force.simhash_components(docs))

    actual = near_duplicate_groups(docs_df).collect()
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in actual
    ) == to_sorted_tuples(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    deduplicated_rows = [row[:3] for row in deduplicated_df.collect()]
    assert (
        len(deduplicated_rows)
        == len(
            brute_force.find_connected_components(
                fingerprint for _, fingerprint, _ in expected
            )
        )
        < 20
    )
    assert all(
        row in docs and (row[0], brute_force.simhash(row[1]), row[0]) in expected
        for row in deduplicated_rows
    )


def test_handles_empty_input(spark):
    assert (
        near_duplicate_groups(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )
