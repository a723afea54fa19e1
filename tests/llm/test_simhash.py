import random

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import simhash
from cohortwise.llm.components import find_component_roots, contract_to_stars
from cohortwise.llm.hamming import Crowds, HammingLinker
from cohortwise.llm.simhash import (
    TILE_ROWS,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)
from cohortwise.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, make_overlapping_documents, prose, table


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_groups_match_brute_force(spark, request, large):
    rows = [*make_overlapping_documents(), (None, "a text whose only row has no id")]
    if large:
        request.getfixturevalue("as_if_large")
        rows += [(-99, "")] * 40
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    min_doc_ids = {}
    for group in brute_force.hamming_groups(set(fingerprints), 4):
        ids = [
            doc_id
            for (doc_id, _), fp in zip(rows, fingerprints)
            if fp in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    actual = near_duplicate_groups(table(spark, rows)).collect()
    expected = [
        (doc_id, fp, min_doc_ids[fp]) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert to_multiset(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in actual
    ) == to_multiset(expected)

    deduplicated = drop_near_duplicates(table(spark, rows)).collect()
    assert len(deduplicated) == len(brute_force.hamming_groups(set(fingerprints), 4))
    assert all(
        row in rows and row.doc_id == min_doc_ids[brute_force.fingerprint(row.text)]
        for row in deduplicated
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    text = "x " * 600_000 + "y " * 600_100
    fingerprint = with_fingerprints(table(spark, [(1, text)])).first().fingerprint
    assert fingerprint % 2**64 == brute_force.fingerprint("y y y y")


def test_fingerprint_bit_is_zero_on_tie(spark):
    text = prose(random.Random(1), 5)
    hashes = [
        brute_force.fingerprint(" ".join(text.split()[start : start + 4]))
        for start in (0, 1)
    ]
    assert (
        with_fingerprints(table(spark, [(1, text)])).first().fingerprint % 2**64
        == hashes[0] & hashes[1]
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 256), (4, 3), (1, 3), (7, 256), (18, 3)]
)
def test_connected_components_match_brute_force_hamming_groups(
    spark, set_limit, distance, tile_rows
):
    set_limit(TILE_ROWS, tile_rows)
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(hashes) < 400:
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1])
        )
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    signed = np.array(list(set(hashes)), np.uint64).view(np.int64).tolist()
    roots = dict(
        find_component_roots(
            find_near_duplicate_edges(
                table(spark, zip(signed), "fingerprint long"), distance
            )
        ).collect()
    )
    actual = {}
    for fp in signed:
        actual.setdefault(roots.get(fp, fp), set()).add(fp % 2**64)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, brute_force.hamming_groups(set(hashes), distance))
    )


def test_dense_cluster_does_not_emit_all_pairwise_edges(spark):
    cluster = [(1 << i | 1 << j,) for i in range(60) for j in range(i)]
    assert find_near_duplicate_edges(
        table(spark, cluster, "fingerprint long"), 4
    ).count() < 10 * len(cluster)


def tile_rows(*rows: tuple[np.ndarray, np.ndarray | None]) -> pa.RecordBatch:
    columns = (
        [None if tile is None else list(zip(tile, tile)) for tile in col]
        for col in zip(*rows)
    )
    return pa.record_batch(
        [pa.array(col, pa.list_(simhash._MEMBER_TYPE)) for col in columns],
        names=["members", "others"],
    )


def make_colliding_fingerprints(
    rng: np.random.Generator, count: int, random_bits: int = 43
) -> np.ndarray:
    return rng.integers(2**random_bits, size=count) << 64 - random_bits


@pytest.mark.parametrize(
    ("distance", "open_bits"), [(4, 43), (1, 43), (6, 43), (4, 14)]
)
def test_large_tiles_connect_all_near_duplicate_pairs(distance, open_bits):
    rng = np.random.default_rng(distance)
    left = make_colliding_fingerprints(rng, 2_500, open_bits)
    flip_masks = [
        (1 << 63 - rng.choice(open_bits, distance + i % 2, replace=False)).sum()
        for i in range(2_500)
    ]
    right = left ^ flip_masks
    combined = np.append(left, right)
    neighbors = [
        np.flatnonzero(np.bitwise_count((combined ^ fp).view(np.uint64)) <= distance)
        for fp in combined
    ]
    expected = contract_to_stars(
        np.repeat(combined, list(map(len, neighbors))),
        combined[np.concatenate(neighbors)],
    )
    for rows in (
        [(combined[:9], None), (combined, None)],
        [(left, None), (left, right), (right, None)],
    ):
        (edges,) = simhash._verify_candidates(distance, None, [tile_rows(*rows)])
        assert np.array_equal([edges["node"], edges["parent"]], expected)


def test_random_bucket_collisions_require_few_comparisons():
    bucket = make_colliding_fingerprints(np.random.default_rng(0), 50_000)
    linker = HammingLinker(bucket, bucket, 4)
    zeros = np.zeros(len(bucket), np.int64)
    linker.connect(Crowds(np.arange(len(bucket)), zeros, zeros))
    assert linker.comparisons < 25 * len(bucket)


def test_clusters_templated_pages_with_subquadratic_comparisons(spark):
    template = prose(random.Random(2), 60)
    comparison_counts = []
    for num_pages in (4_000, 16_000):
        texts = [
            template + "".join(f" p{page}w{word}" for word in range(8))
            for page in range(num_pages)
        ]
        fingerprints = np.unique(
            simhash._compute_fingerprints(4, Texts.of(pa.array(texts)))["fingerprint"]
        )
        comparisons = spark.sparkContext.accumulator(0)
        edges = find_near_duplicate_edges(
            table(spark, zip(fingerprints), "fingerprint long"), 4, comparisons
        ).toArrow()
        neighbors = [
            fingerprints[np.bitwise_count((fingerprints ^ fp).view(np.uint64)) <= 4]
            for fp in fingerprints
        ]
        expected = contract_to_stars(
            np.repeat(fingerprints, list(map(len, neighbors))),
            np.concatenate(neighbors),
        )
        assert np.array_equal(
            contract_to_stars(*(column.to_numpy() for column in edges.columns)),
            expected,
        )
        comparison_counts.append(comparisons.value)
    assert 0 < comparison_counts[1] < 6 * comparison_counts[0]


def test_drop_near_duplicates_does_not_shuffle_text(spark):
    rows = list(dict(make_overlapping_documents()).items())
    plan = (
        drop_near_duplicates(table(spark, rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_long_chain_in_random_order_forms_one_component(spark):
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(501, 500)]
    roots = dict(
        find_component_roots(table(spark, edges, "node long, parent long")).collect()
    )
    assert roots == dict.fromkeys(range(-99, 100), -100) | {501: 500}
