"""Test that branch-and-bound search matches brute force while scoring fewer pairs."""

import math

import numpy as np

from eddyline.llm.ball_tree import INT64_INFO, TopKSearch
from eddyline.llm.vector_search import ShardingConfig, top_k
from tests.llm.corpus import frame
from tests.support import collect_sorted_rows

SMALL_SHARDS = ShardingConfig(shard_values=150, block_values=100, leaf_rows=4)


def brute_force_top_k(vectors: dict, query_ids, k: int):
    for query_id in query_ids:
        scored = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_ties_and_heavily_duplicated_vector_across_search_rounds(spark):
    random_vectors = np.random.default_rng(0).integers(-3, 4, (450, 4)).tolist()
    vectors = {
        n: [1, 1, 1, 1] if n % 3 == 0 else vector
        for n, vector in enumerate(random_vectors)
    }
    vectors[20] = [0, 0, 0, 0]
    vectors_df = frame(spark, vectors.items(), "vec_id bigint, embedding array<int>")
    result_df = top_k(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 7, sharding=SMALL_SHARDS
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(vectors, range(0, 450, 20), 7)
    )


def test_edge_case_vectors(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [0.5],
        3: [],
        4: [-1.0, 0.25, *[1.0] * 5000],
        5: [1.0, 2.0],
    }
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf]),
        (None, [9.0]),
    ]
    duplicate_id_rows = [(1, [1.0, 2.0]), (2, [7.0])]
    vectors_df = frame(
        spark,
        [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows],
        "vec_id int, embedding array<float>",
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df)) == list(
        brute_force_top_k(valid_vectors, valid_vectors, 10)
    )


def test_large_integer_scores_are_exact_and_self_matches_can_be_included(spark):
    vectors = [("a", [2**30, 0]), ("b", [2**30, 1]), ("c", [2**62, 0])]
    vectors_df = frame(spark, vectors, "vec_id string, embedding array<bigint>")
    result_df = top_k(vectors_df, vectors_df.filter("vec_id = 'b'"), skip_own=False)
    assert collect_sorted_rows(result_df.drop("query_id")) == [
        (1, "c", INT64_INFO.max),
        (2, "b", 2**60 + 1),
        (3, "a", 2**60),
    ]


def test_no_vectors_or_no_queries(spark):
    vectors_df = frame(spark, [(1, [1.0])], "vec_id int, embedding array<double>")
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()


def test_prunes_clusters_and_shared_score_threshold_improves_pruning():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(32, 16))
    vectors = np.repeat(centroids, 128, axis=0) + rng.normal(0, 0.01, (4096, 16))
    no_exclusions = np.full(32, -1)
    scores = centroids @ vectors.T
    baseline_search = TopKSearch(
        vectors, centroids, no_exclusions, np.full(32, -np.inf), 5, 16
    )
    assert (baseline_search.rows == np.argsort(-scores)[:, :5]).all()
    assert baseline_search.n_scored < scores.size / 3
    bounded_search = TopKSearch(
        vectors, centroids, no_exclusions, 1.5 * scores.max(axis=1), 5, 16
    )
    assert bounded_search.n_scored < baseline_search.n_scored / 2
