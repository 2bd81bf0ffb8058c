import math

import numpy as np

from materia.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import components, table
from tests.support.data import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_skewed_label_split_into_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))[np.minimum(rng.integers(0, 18, 400), 11)]
    vectors = centroids + rng.normal(size=(400, 6)) * rng.choice(
        [0, 0.1, 0.3], (400, 1)
    )
    labels = rng.choice(3, 400, p=[0.8, 0.1, 0.1])
    ids = rng.permutation(400).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)])
    vectors_df = table(spark, zip(ids, vectors.tolist(), labels), VECTOR_SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, block_size=32),
        [
            (i, n - 1, groups[i], groups[i] == i)
            for i, n in zip(ids, adjacency.sum(axis=1))
        ],
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(33, [1.0, 0.0], 2), (34, [-1.0, 0.0], 1), (None, [1.0, 0.0], 1)]
    chain = [
        (3, [1e200, 0.0], 1),
        (3, [1e200, 0.0], 1),
        (2, [1.0, 0.15], 1),
        (1, [1e-200, 3e-201], 1),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(table(spark, singletons + chain, VECTOR_SCHEMA)),
        [(i, 0, i, True) for i, _, _ in singletons]
        + [(3, 2, 1, False), (3, 2, 1, False), (2, 3, 1, False), (1, 1, 1, True)],
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
