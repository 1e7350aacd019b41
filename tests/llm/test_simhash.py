"""Test SimHash clustering and the pivot search against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from stallbook.llm.pivots import (
    partition_into_cells,
    find_close_pairs,
    find_spanning_edges,
    find_candidate_pairs,
)
from stallbook.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    create_documents_df,
    collect_documents,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[k : k + 3] for k in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_chain() -> list[tuple[int, str]]:
    """Return successive one-word edits of a text, so that near-duplicates link transitively."""
    words, versions = random_text(1, 900).split(), []
    for version in range(60):
        words[15 * version] = f"edit{version}"
        versions.append((100 + version * 37 % 60, " ".join(words)))
    return versions


ROWS = [
    *near_duplicate_chain(),
    *((n, random_text(n if n % 3 else 0, 30)) for n in range(60)),
    *edge_case_documents(),
]


def reference_clusters() -> list[list[tuple]]:
    """Return connected components of ``(doc_id, text, fingerprint)`` rows, each sorted by ID."""
    clusters: list[list[tuple]] = []
    for doc_id, text in ROWS:
        fingerprint = reference_fingerprint(text)
        neighbors = [
            c
            for c in clusters
            if any((fingerprint ^ other).bit_count() <= 3 for *_, other in c)
        ]
        clusters = [c for c in clusters if c not in neighbors] + [
            sum(neighbors, [(doc_id, text, fingerprint)])
        ]
    return [
        sorted(cluster, key=lambda row: (row[0] is None, row[0] or 0))
        for cluster in clusters
    ]


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, about a third at Hamming distance 3 from one center."""
    rng = random.Random(5)
    center = rng.getrandbits(64)
    bit_flips = (rng.sample(range(44, 64), 3) for _ in range(count // 3))
    clustered = (center ^ sum(1 << bit for bit in bits) for bits in bit_flips)
    uniform = (rng.getrandbits(64) for _ in range(2 * count // 3))
    return np.array(sorted({*clustered, *uniform}), np.uint64)


def test_clusters_match_connected_components_of_close_pairs(spark):
    clusters = reference_clusters()
    chain = max(
        clusters, key=lambda cluster: len({fingerprint for *_, fingerprint in cluster})
    )
    assert any(
        (left[2] ^ right[2]).bit_count() > 3 for left, right in combinations(chain, 2)
    )
    expected = [
        (doc_id, hex(fingerprint), cluster[0][0], len(cluster))
        for cluster in clusters
        for doc_id, _, fingerprint in cluster
    ]
    actual = collect_rows(
        find_near_duplicates(create_documents_df(spark, ROWS), cell_rows=48)
    )
    assert_same_rows(
        [
            (doc_id, hex(fingerprint % 2**64), *rest)
            for doc_id, fingerprint, *rest in actual
        ],
        expected,
    )


def test_keeps_one_row_per_cluster(spark):
    deduplicated = collect_documents(
        drop_near_duplicates(create_documents_df(spark, ROWS))
    )
    assert_same_rows(deduplicated, [cluster[0][:2] for cluster in reference_clusters()])


def test_pivots_prune_distant_pairs_without_false_negatives():
    fingerprints = clustered_fingerprints(600)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    close_pairs = np.argwhere(np.tril(distances <= 3, -1))
    assert (
        np.array_equal(np.transpose(find_close_pairs(fingerprints, 3)), close_pairs)
        and len(close_pairs) > 100
    )
    assert distances[find_candidate_pairs(fingerprints, 3)].max() <= 9


def test_dense_cluster_is_partitioned_into_bounded_cells_preserving_close_pairs(spark):
    fingerprints = clustered_fingerprints(1200)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    cells_by_fingerprint = defaultdict(set)
    cell_sizes = defaultdict(int)
    for cell, fingerprint in partition_into_cells(fingerprints_df, 3, 64).collect():
        cells_by_fingerprint[fingerprint % 2**64].add(cell)
        cell_sizes[cell] += 1
    assert max(cell_sizes.values()) <= 64
    for left, right in fingerprints[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3)
    ].tolist():
        assert cells_by_fingerprint[left] & cells_by_fingerprint[right]


def test_spanning_edges_are_independent_of_row_order(spark):
    fingerprints = clustered_fingerprints(300).view(np.int64)
    forward_edges, reversed_edges = (
        sorted(
            collect_rows(
                find_spanning_edges(
                    spark.createDataFrame(pa.table({"fingerprint": values})), 3
                )
            )
        )
        for values in (fingerprints, fingerprints[::-1])
    )
    assert forward_edges == reversed_edges and 0 < len(forward_edges) < len(
        fingerprints
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
