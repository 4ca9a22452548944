"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from itertools import product
from operator import mul

import numpy as np
import pytest

from millplan.llm import cover_tree, curve_search, exact_search, jobs, vectors
from millplan.llm.hilbert import hilbert_keys
from tests.llm.corpus import assert_job_matches_sql, load_sample_rows, table
from tests.support import assert_same_rows, to_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0]),
    (9000, None),
    (9010, [None, 1.0]),
    (9020, [float("nan")]),
    (9030, [1.0, -float("inf")]),
]


def generate_clustered_vectors(count, dims, num_clusters, noise, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, dims))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres[rng.integers(num_clusters, size=count)] + noise * rng.normal(
        size=(count, dims)
    )


def brute_force_search(vectors_by_id, query_stride, k):
    ids = np.array(list(vectors_by_id))
    dims = max(map(len, vectors_by_id.values()))
    points = np.array(
        [[*vector, *[0] * (dims - len(vector))] for vector in vectors_by_id.values()]
    )
    rows = []
    for query_id, query in zip(
        ids[ids % query_stride == 0].tolist(), points[ids % query_stride == 0]
    ):
        scores = np.cumsum(points * query, axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[idx].item(), scores[idx].item())
            for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(actual, wanted):
    """Return the fraction of true neighbours that were retrieved with exactly the expected score."""
    return len(
        {(row[0], *row[2:]) for row in actual} & {(row[0], *row[2:]) for row in wanted}
    ) / len(wanted)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.floor(256 * generate_clustered_vectors(3000, 4, 5, 0.2))
    nodes = [cover_tree.build_tree(points)]
    for node in nodes:
        assert (
            np.linalg.norm(points[node.members] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            assert sorted(
                np.concatenate([child.members for child in node.children])
            ) == sorted(node.members)
            centres = np.unique(
                [node.centre, *(child.centre for child in node.children)], axis=0
            )
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                (distances == 0) | (distances > node.radius / cover_tree.BASE)
            ).all()
        nodes += node.children
    assert len(nodes) > 30


@pytest.mark.parametrize(
    ("scale", "noise", "most_scored"),
    [(256, 0.02, 0.15), (2, 0.5, 1), (2**28, 1e-8, 1)],
)
def test_dual_tree_search_is_exact_and_prunes_clusters(scale, noise, most_scored):
    points = np.floor(scale * generate_clustered_vectors(4000, 8, 30, noise)).astype(
        np.int64
    )
    ids = np.arange(4000)
    search = cover_tree.DualTreeSearch(
        ids[::4], points[::4], np.full(1000, cover_tree.NO_SCORE), 3
    )
    actual = zip(*(column.tolist() for column in search.run(ids, points)))
    assert list(actual) == [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_search(dict(enumerate(points)), 4, 3)
    ]
    assert search.pairs_scored <= most_scored * 4000 * 1000


def test_exact_search_across_blocks_with_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERIES_PER_TURN", 16)
    valid_vectors = dict(
        enumerate(
            [
                *generate_clustered_vectors(400, 6, 6, 0.03).tolist(),
                *[[0.4] * 6] * 200,
                [],
                [0.0] * 6,
                [3.0],
            ]
        )
    )
    rows = [
        *valid_vectors.items(),
        *INVALID_VECTORS,
        (10, valid_vectors[10]),
        (10, [9.0] * 6),
    ]
    df = table(spark, rows, SCHEMA).withColumn(
        "embedding", exact_search.quantise("embedding")
    )
    result_df = exact_search.top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, block_rows=64
    )
    quantised = {
        vec_id: [int(np.floor(256 * x)) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert_same_rows(
        result_df, [(*row, None) for row in brute_force_search(quantised, 10, 5)]
    )


def reference_integer_search(vectors_by_id, query_stride, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors_by_id.items()
    }
    for query_id in (vec_id for vec_id in quantised if vec_id % query_stride == 0):
        scores = {
            vec_id: sum(map(mul, quantised[query_id], vector))
            for vec_id, vector in quantised.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        for rank, vec_id in enumerate(top_k, 1):
            score = scores[vec_id]
            yield query_id, rank, vec_id, *(
                (score, None) if -(2**63) <= score < 2**63 else (None, str(score))
            )


def test_large_norm_vectors_work_as_candidates_and_queries(spark, tmp_path):
    points = generate_clustered_vectors(600, 6, 6, 0.03)
    points[[7, 8, 50, 51, 52, 53]] *= np.array([1e7, 1e12, 1e12, 1e30, -1e7, 3e38])[
        :, None
    ]
    vectors_by_id = dict(enumerate(points.astype(np.float32).tolist()))
    df = table(spark, vectors_by_id.items(), "vec_id bigint, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = list(reference_integer_search(vectors_by_id, 50, 5))
    assert {7, 8} <= {row[2] for row in expected if row[3]} and any(
        row[4] for row in expected
    )
    assert_same_rows(jobs.exact_top_scores(spark, tmp_path), expected)
    df = df.withColumn("embedding", exact_search.quantise("embedding"))
    assert_same_rows(
        exact_search.top_inner_products(
            df.filter("vec_id % 50 = 0"), df, 5, block_rows=64
        ),
        expected,
    )


def test_scores_overflowing_bigint_are_ranked_and_reported_exactly(spark):
    large_values = [
        1e300,
        -1e300,
        1e30,
        -1e30,
        9e29,
        -9e29,
        2.0**47,
        -(2.0**47),
        1.0,
        0.0,
    ]
    vectors_by_id = dict(
        enumerate(
            [large, small / 256] for large in large_values for small in (0, 1, -1, 1)
        )
    )
    df = table(spark, vectors_by_id.items(), SCHEMA).withColumn(
        "embedding", exact_search.quantise("embedding")
    )
    for k in (3, len(vectors_by_id)):
        result_df = exact_search.top_inner_products(df, df, k, block_rows=16)
        assert_same_rows(result_df, list(reference_integer_search(vectors_by_id, 1, k)))


@pytest.mark.parametrize(
    "search", [exact_search.top_inner_products, curve_search.approximate_neighbours]
)
def test_search_handles_fewer_than_k_vectors_and_empty_input(spark, search):
    df = table(spark, [(1, [1.0, 2.0]), (2, [3.0]), (3, [3.0, 0.0])], SCHEMA)
    query_df = table(spark, [(1, [-1.0, 5.0, 7.0])], SCHEMA)
    assert_same_rows(
        search(query_df, df, 5).drop("wide_score"), [(1, 1, 2, -3), (1, 2, 3, -3)]
    )
    assert (
        search(query_df, df.limit(0), 5).count()
        == search(query_df.limit(0), df, 5).count()
        == 0
    )


def test_exact_search_matches_sql_on_sample_embeddings(spark, samples):
    assert_job_matches_sql(
        spark, jobs.exact_top_scores, samples / "sf0.001", "embeddings"
    )


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dims, bits):
    cells = np.array(list(product(range(2**bits), repeat=dims)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_small_window_radius_meets_recall_target_on_clustered_vectors(spark):
    points = generate_clustered_vectors(4000, 24, 60, 0.02) * np.random.default_rng(
        1
    ).uniform(0.95, 1.05, (4000, 1))
    valid_vectors = dict(enumerate([*points.tolist(), *[points[0].tolist()] * 30]))
    df = table(
        spark,
        [
            *valid_vectors.items(),
            *INVALID_VECTORS,
            (9040, [0.0] * 24),
            (9050, []),
            (10, valid_vectors[10]),
        ],
        SCHEMA,
    )
    index = curve_search.build_index(df.filter("vec_id % 10 = 0"), df)
    radius = curve_search.calibrate_window_radius(index, 10, probe_queries=100)
    actual = to_sorted_tuples(curve_search.search_windows(index, 10, radius))
    expected = brute_force_search(valid_vectors, 10, 10)
    assert (
        index.size == len(valid_vectors)
        and curve_search.NUM_CURVES * 2 * radius < len(valid_vectors) / 4
    )
    assert [row[:2] for row in actual] == [
        row[:2] for row in expected
    ] and compute_recall(actual, expected) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_recall_on_sample_embeddings(spark, samples):
    vectors_by_id = {
        row["vec_id"]: row["embedding"]
        for row in load_sample_rows(samples, "embeddings", "sf0.1")
    }
    expected = brute_force_search(vectors_by_id, 20, 20)
    actual = to_sorted_tuples(jobs.nearest_neighbours(spark, samples / "sf0.1"))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
