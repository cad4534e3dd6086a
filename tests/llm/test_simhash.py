import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.components import _large_star, _small_star, connected_components
from marketlens.llm.joins import salted_left_join
from marketlens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    NO_AQE_OR_BROADCAST_SETTINGS,
    make_documents,
    preserves_conflicting_columns,
    largest_task_share,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    components = {node: {node} for node in fingerprints}
    nodes = np.array([*fingerprints])
    values = np.array([v % 2**64 for v in fingerprints.values()], np.uint64)
    for value in values:
        neighbors = nodes[np.bitwise_count(values ^ value) <= max_distance]
        merged = set().union(*(components[node] for node in neighbors))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b", generate_text(1, 100_000)]
    fingerprints_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text")
    )
    assert [
        value % 2**64 for _, value in collect_sorted_tuples(fingerprints_df)
    ] == list(map(simhash, texts))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    bit_masks = [1 << bit for bit in range(0, 63, 5)] + [-(1 << 63)]
    centres = [rng.getrandbits(63) for _ in range(15)]
    variants = {
        centre ^ sum(rng.sample(bit_masks, rng.randrange(6))) for centre in centres * 8
    }
    fingerprints = dict(enumerate(variants))
    nodes_df = spark.createDataFrame(
        fingerprints.items(), "node long, fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(nodes_df, max_distance)
        ).collect()
    )
    assert {
        node: roots.get(node, node) for node in fingerprints
    } == find_connected_components(fingerprints, max_distance)


def test_long_chain_forms_single_component(spark):
    node_ids = random.Random(1).sample(range(200), 200)
    roots_df = connected_components(
        spark.createDataFrame(zip(node_ids, node_ids[1:]), "a long, b long")
    )
    assert collect_sorted_tuples(roots_df) == [(node, 0) for node in range(1, 200)]


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 3_000)
    rows = [
        (4, text + " more"),
        (2, text.upper()),
        (2, text.upper()),
        (9, text),
        (5, generate_text(2, 50)),
    ]
    rows += [(6, None), (7, " "), (None, text)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (5,),
        (6,),
    ]
    assert preserves_conflicting_columns(deduplicated_df)
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, id, 0) AS key")
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        joined_df = salted_left_join(
            skewed_df, spark.range(9).selectExpr("id key", "id value"), ["key"], "id"
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("value"))
            .collect()
        )
    assert max(row[1] for row in partition_counts) < 0.3 * 30_000
    assert [sum(row[n] for row in partition_counts) for n in (1, 2)] == [30_000, 15_005]


def test_high_degree_node_edges_are_spread_across_partitions(spark):
    neighbors_df = spark.range(1, 5_000)
    with settings(spark, NO_AQE_OR_BROADCAST_SETTINGS):
        assert (
            largest_task_share(
                _large_star(neighbors_df.selectExpr("id node", "0L root"))
            )
            < 0.5
        )
        edges_df = _small_star(neighbors_df.selectExpr("5000L node", "id root"))
        assert collect_sorted_tuples(edges_df) == [
            (node, 1) for node in range(2, 5_001)
        ]


def test_near_duplicate_report_matches_brute_force(spark, large):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in large.read("documents").to_pylist()
    }
    roots = find_connected_components(fingerprints, 2)
    assert (
        len(set(roots.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        collect_sorted_tuples(queries.near_duplicates(spark, large.folder)) == expected
    )
