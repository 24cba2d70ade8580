"""Test that near-duplicate groups match an all-pairs comparison, even with heavily skewed signatures."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexloom.llm.components import component_roots
from lexloom.llm.hamming_blocks import candidate_tile_pairs
from lexloom.llm.hamming_join import hamming_links
from lexloom.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from lexloom.llm.skew import salted_join, with_group_minimum
from tests.llm import brute
from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    prose,
    fuzz_texts,
)
from tests.support import local_table, settings, sorted_rows


def flip_bits(rng, value, n_bits):
    """Flip `n_bits` random bits of `value` and return the result as a signed 64-bit integer."""
    flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return (flipped + 2**63) % 2**64 - 2**63


def collect_hamming_links(spark, fingerprints, max_distance, **options):
    df = local_table(spark, [(value,) for value in fingerprints], "fingerprint long")
    return hamming_links(df, max_distance, **options).collect()


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_brute_force(spark, size):
    texts = EDGE_CASE_TEXTS + fuzz_texts(4, 200)
    fingerprints = collect_ordered(documents(spark, enumerate(texts)), simhash(size))
    assert [value % 2**64 for value in fingerprints] == [
        brute.simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 4, 5, 6])
def test_finds_each_pair_within_max_distance_exactly_once(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [flip_bits(rng, 0, 32) for _ in range(300)] + [0, -1, -(2**63), 2**63 - 1]
    fingerprints = {
        *centres,
        *(flip_bits(rng, centre, rng.randint(1, 7)) for centre in centres),
    }
    expected = brute.close_pairs(
        {value: value for value in sorted(fingerprints, reverse=True)}, max_distance
    )
    assert sorted(collect_hamming_links(spark, fingerprints, max_distance)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("block_size", "changes"), [(5000, {}), (40, LARGE_SCALE_CONF), (3, {})]
)
def test_skewed_signatures_preserve_connected_components(spark, block_size, changes):
    rng = random.Random(5)
    cluster = {flip_bits(rng, 12345, rng.randint(0, 7)) for _ in range(500)}
    same_segment_values = {rng.getrandbits(20) << 30 for _ in range(300)}
    fingerprints = {value: value for value in cluster | same_segment_values}
    with settings(spark, changes):
        edges = collect_hamming_links(spark, fingerprints, 4, block_size=block_size)
    assert brute.min_id_components(fingerprints, edges) == brute.min_id_components(
        fingerprints, brute.close_pairs(fingerprints, 4)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = {1 << a | 1 << b for a in range(60) for b in range(60)}
    assert (
        len(set(collect_hamming_links(spark, fingerprints, 4)))
        < math.comb(len(fingerprints), 2) / 50
    )


def test_candidate_pruning_in_large_block_preserves_all_close_pairs():
    rng = random.Random(8)
    centres = [flip_bits(rng, 0, 32) for _ in range(8000)]
    same_segment_values = np.unique(
        np.array([*centres, *(flip_bits(rng, centre, 5) for centre in centres)])
        >> 21
        << 21
    )

    def find_close_pairs(rows, columns):
        row_indices, column_indices = np.nonzero(
            np.bitwise_count((rows[:, None] ^ columns).view(np.uint64)) <= 4
        )
        return zip(rows[row_indices].tolist(), columns[column_indices].tolist())

    tiles = list(candidate_tile_pairs(same_segment_values, same_segment_values, 4))
    expected = {
        pair
        for rows in np.array_split(same_segment_values, 50)
        for pair in find_close_pairs(rows, same_segment_values)
    }
    assert len(expected) > 1.5 * len(same_segment_values)
    assert {pair for tile in tiles for pair in find_close_pairs(*tile)} == expected
    assert (
        sum(len(rows) * len(columns) for rows, columns in tiles)
        < len(same_segment_values) ** 2 / 50
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [(node + 1, node) for node in range(200)] + [
        (999, node) for node in range(500, 700)
    ]
    edges += [
        tuple(sorted(rng.sample(range(-400, 0), 2), reverse=True)) for _ in range(250)
    ] * 2
    expected = brute.min_id_components({node for edge in edges for node in edge}, edges)
    roots_df = component_roots(local_table(spark, edges, "high long, low long"))
    assert sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_and_drops_exact_and_near_duplicates(spark):
    rng = random.Random(7)
    originals = [prose(rng, 400) for _ in range(25)]
    texts = (
        EDGE_CASE_TEXTS
        + originals
        + [f"{text} {prose(rng, rng.randrange(12))}" for text in originals * 4]
    )
    texts = dict(zip(rng.sample(range(-99, 999), len(texts)), texts))
    docs = documents(spark, texts.items())
    expected = brute.component_ids(texts)
    assert len(set(expected.values())) < len(
        {brute.simhash(text) for text in texts.values()}
    )
    assert (
        dict(near_duplicate_groups(docs).select("doc_id", "component_id").collect())
        == expected
    )
    assert collect_ordered(drop_near_duplicates(docs), "doc_id") == sorted(
        set(expected.values())
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (None, "C"),
        (None, "d"),
        (9, None),
    ]
    docs = documents(spark, [*rows, (8, " ")])
    groups = sorted(
        near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str
    )
    assert groups == [
        (3, 3),
        (5, 3),
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
        (None, 3),
        *[(None, None)] * 3,
    ]
    deduped_rows = sorted_rows(drop_near_duplicates(docs), F.lower("text"), "doc_id")
    assert deduped_rows == [(" ", 8), ("a", 5), ("b", 3), ("c", None), ("d", None)]


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 1, -1).otherwise(F.col("id") % 100)
    )
    with settings(spark, LARGE_SCALE_CONF):
        group_min_df = with_group_minimum(skewed_df, "key", "id", "least")
        joined_df = salted_join(
            skewed_df, group_min_df.select("key", "least").distinct(), ["key"], "id"
        )
        for df in group_min_df, joined_df:
            assert df.filter(F.col("least") == F.abs("key")).count() == 6000
            assert (
                max(
                    count
                    for _, count in df.groupBy(F.spark_partition_id()).count().collect()
                )
                < 1500
            )
