import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import queries
from cartlens.llm.embeddings import PStableLSH, embedding_groups
from tests.llm.corpus import sample
from tests.llm.graphs import reference_connected_components
from tests.support import assert_rows_equal, data_dir, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(vectors, labels):
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (row, int(adjacency[row].sum()), root, root == row)
        for row, root in enumerate(roots)
    ]


@pytest.mark.parametrize("vectors", [100, 10**8])
def test_lsh_plan_has_high_recall_and_few_false_positives(vectors):
    rng = np.random.default_rng(0)
    lsh = PStableLSH.plan(vectors, 0.93, miss_rate=0.01, seed=1)
    points = l2_normalize(rng.normal(size=(600, 64)))
    cells = lsh.cells(points)
    assert (cells == lsh.cells(rotate_to_cosine(points, 0.93, rng))).any(
        axis=1
    ).mean() > 0.975
    assert (cells[1:] == cells[:-1]).mean() * vectors < 0.5
    assert np.array_equal(lsh.cells(points[7:8], slice(3, 4)), cells[7:8, 3:4])


def test_groups_match_brute_force_reference(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(60, 24)))
    chain = [base[0]]
    for _ in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    dense_cluster = [
        rotate_to_cosine(np.tile(base[1], (size, 1)), cosine, rng)
        for size, cosine in [(90, 0.995), (50, 0.96)]
    ]
    above_threshold = rotate_to_cosine(base[2:22], 0.9301, rng)
    below_threshold = rotate_to_cosine(base[22:42], 0.9299, rng)
    vectors = np.vstack(
        [
            base,
            chain,
            *dense_cluster,
            above_threshold,
            below_threshold,
            np.tile(base[2], (30, 1)),
            5 * base[3],
            -base[4],
        ]
    )
    vectors = rng.permutation(vectors)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = embedding_groups(
        table(spark, VECTORS_SCHEMA, *rows),
        within="label",
        miss_rate=1e-6,
        chunk_rows=16,
    )
    assert_rows_equal(actual, reference_duplicate_groups(vectors, labels))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [3.0, 4.0], None),
        (31, [3.0, 4.0], None),
        (32, [3.0, 4.0], 2),
        (33, [3.0, 4.0, 0.0], 1),
    ]
    duplicates = [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e200, 4e200], 1),
        (None, [3e-200, 4e-200], 1),
    ]
    vectors = table(spark, VECTORS_SCHEMA, *singletons, *duplicates).withColumns(
        {"node": F.lit(0), "kept": F.lit("x")}
    )
    assert_rows_equal(
        embedding_groups(vectors, within="label"),
        [(key, 0, key, True) for key, *_ in singletons]
        + [(key, 3, 1, key == 1) for key, *_ in duplicates],
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(table(spark, VECTORS_SCHEMA)).count() == 0


def test_groups_match_reference_on_sample_data(spark):
    rows = sorted(sample("embeddings"), key=lambda row: row["vec_id"])
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert_rows_equal(
        queries.embedding_duplicates(spark, data_dir("sf0.001")),
        reference_duplicate_groups(vectors, labels),
    )
