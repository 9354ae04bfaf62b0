"""Compare SimHash near-duplicate groups and connected components with brute-force references."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    generate_text,
    read_stored_documents,
)
from wardclock.llm.simhash import (
    find_near_duplicate_edges,
    connected_components,
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
    simhash_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(hashes)))
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def test_fingerprints_match_reference_for_edge_cases():
    for text in [
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
        "A b",
        "a b c d e",
        "É é x y z",
        "x x x x x x y",
    ]:
        assert compute_simhash(text.encode()) == reference_fingerprint(text)


def test_sample_corpus_matches_all_pairs_comparison(spark, sample_tables):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_documents(sample_tables)
    }
    groups = group_by_hamming_distance(fingerprints.values(), 4)
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert any(len(group) > 1 for group in groups.values())
    assert collect_sorted_rows(simhash_components(spark, sample_tables)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd_size", "tile_size"),
    [(4, 1000, 8), (4, 3, 16), (0, 3, 16), (1, 3, 16), (7, 20, 50)],
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, max_distance, crowd_size, tile_size
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, max_distance, max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = sorted(
        {value - (value >> 63 << 64) for value in fingerprints}
    )
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(value,) for value in signed_fingerprints]
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df, max_distance, crowd_size, tile_size
    )
    assert reference_connected_components(
        signed_fingerprints, edges_df.collect()
    ) == group_by_hamming_distance(signed_fingerprints, max_distance)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = find_near_duplicate_edges(frame(spark, "fingerprint bigint", cluster))
    assert edges_df.count() < 100 * len(cluster) < len(cluster) ** 2 / 10


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(1, 0), (900, 900), (None, 901)]
    )
    component_by_node = dict(
        connected_components(frame(spark, "a bigint, b bigint", edges)).collect()
    )
    assert set(component_by_node) == set(range(-199, 301))
    assert (
        len({(node < 0, component) for node, component in component_by_node.items()})
        == len(set(component_by_node.values()))
        == 2
    )


def test_groups_edge_case_documents_and_keeps_one_per_group(spark):
    documents_df = with_conflicting_columns(
        corpus(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (9, generate_text(4, 60_000) + " more"),
                (None, generate_text(2, 80)),
            ],
        )
    )
    expected_ids = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        *[(5, 5)] * 3,
        (None, 5),
        (None, None),
        (-7, -7),
        (8, 8),
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(documents_df).drop("fingerprint")
    ) == sort_rows([*expected_ids, (9, 9), (2**62, 9)])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "row")) == [
        (doc_id, "mine") for doc_id in (None, -7, 1, 4, 5, 5, 8, 9)
    ]


def test_large_duplicate_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    groups_df = near_duplicate_groups(
        corpus(session, [(doc_id, generate_text(1, 10)) for doc_id in range(4000)])
    )
    partition_counts_pdf = (
        groups_df.groupBy(F.spark_partition_id(), "component_id").count().toPandas()
    )
    assert set(partition_counts_pdf.component_id) == {0}
    assert partition_counts_pdf["count"].sum() == 4000
    assert partition_counts_pdf["count"].max() < 1000


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).isEmpty()
