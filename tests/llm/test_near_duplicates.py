"""Test near-duplicate clusters against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eddyline.llm import near_duplicates
from eddyline.llm.components import connected_components
from eddyline.llm.minhash import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    sketch,
    prune_candidates,
)
from eddyline.llm.near_duplicates import (
    TEXT_OVERHEAD,
    drop_near_duplicates,
    find_near_duplicates,
)
from eddyline.llm.tables import scratch
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    frame,
    sort_null_safe,
    generate_text,
)
from tests.support import collect_sorted_rows

TINY_CHUNKS = 12 * TEXT_OVERHEAD
SMALL_CHUNKS = 55 * TEXT_OVERHEAD


def shingles(text: str | None, size: int) -> set[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + bool(words))
    return {b" ".join(words[start : start + size]) for start in starts}


def smallest_reachable(edges) -> dict:
    components = {}
    for edge in edges:
        if edge[1] not in components.get(edge[0], ()):
            merged = set(edge).union(*(components.get(node, ()) for node in edge))
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs, config: SimilarityConfig):
    shingle_sets = [
        (doc_id, shingles(text, config.shingle_words)) for doc_id, text in docs
    ]
    component_ids = smallest_reachable(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id) and (overlap := len(a & b))
        if 100 * overlap >= config.percent * (len(a) + len(b) - overlap)
    )
    return [
        (n, len(shingle_set), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingle_set in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    words = generate_text(1, 104).split()
    docs = EDGE_CASE_ROWS + [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "A  Repeated\nROW"),
        (5, "a repeated row."),
        (6, "ünïcödé 東京 🙂\0 İK end"),
        (7, apply_random_edits(LONG_TEXT, 0, 500)),
        (8, "a row without an id"),
        (9, ""),
        (10, "one text of a reused id"),
        (11, "another one under that id"),
    ]
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, docs)))
    assert sort_null_safe(actual) == sort_null_safe(
        brute_force_near_duplicates(docs, SimilarityConfig())
    )
    assert {(2, 80, 1, False), (3, 79, 3, True)} < set(actual)


@pytest.mark.parametrize("rule", [SimilarityConfig(4), SimilarityConfig(2, percent=60)])
def test_sparse_clusters_chains_and_boilerplate_across_many_chunks(spark, rule):
    sparse_cluster = [
        apply_random_edits(
            generate_text(1, 100), n, n % 6 * (1 if rule.percent == 80 else 4)
        )
        for n in range(120)
    ]
    chain = [
        " ".join(generate_text(2, 600).split()[8 * n : 8 * n + 100]) for n in range(60)
    ]
    boilerplate = [
        f"{generate_text(3, 60)} {generate_text(100 + n, n % 40)}" for n in range(120)
    ]
    ids = random.Random(0).sample(range(-500, 500), 300)
    docs = list(zip(ids, sparse_cluster + chain + boilerplate))
    result_df = find_near_duplicates(documents(spark, docs), rule, TINY_CHUNKS)
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_near_duplicates(docs, rule)
    )


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of texts in each tile (chunk pair) passed to `_links`."""
    sizes, original_links = [], near_duplicates._links

    def record_tile_sizes(assignments_df, *args):
        sizes.extend(
            collect_sorted_rows(
                assignments_df.groupBy("near_chunk", "far_chunk").count(), "count"
            )
        )
        return original_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_tile_sizes)
    return sizes


def test_skewed_cluster_is_split_and_scales_linearly(spark, tiles):
    docs = [
        (n, apply_random_edits(generate_text(1, 150), n, n % 3 > 0))
        for n in range(1500)
    ]
    result_df = find_near_duplicates(documents(spark, docs), chunk_bytes=SMALL_CHUNKS)
    assert collect_sorted_rows(result_df.groupBy("component_id").count()) == [(0, 1500)]
    assert np.max(tiles) < 150
    assert np.sum(tiles) < 2000


def test_shared_template_avoids_all_pairs_comparison(spark, tiles):
    docs = [
        (n, f"{generate_text(1, 84)} {generate_text(n + 2, 40 - n % 36)}")
        for n in range(900)
    ]
    result_df = find_near_duplicates(documents(spark, docs), chunk_bytes=SMALL_CHUNKS)
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        docs, SimilarityConfig()
    )
    assert np.sum(tiles) < 3 * len(docs)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(1, 200)),
            (0, apply_random_edits(generate_text(1, 200), 0, 1)),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        docs_df.filter("NOT doc_id <=> 1").distinct()
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((n, 999) for n in range(300, 400)),
        (500, 501),
        (501, 500),
    ]
    with scratch(spark) as store:
        actual = collect_sorted_rows(
            connected_components(frame(spark, edges, "node int, other int"), store)
        )
    assert actual == sorted(
        pair for pair in smallest_reachable(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(percent=50, miss_probability=1e-3)]
)
def test_false_negative_rate_at_threshold_is_within_configured_bound(rule):
    similarity, (n_bands, rows_per_band) = rule.percent / 100, rule.banding
    prune_probability = sum(
        math.comb(n_compared, k) * similarity**k * (1 - similarity) ** (n_compared - k)
        for _, n_compared, min_matches in rule.schedule
        for k in range(min_matches)
    )
    assert (
        0
        < (1 - similarity**rows_per_band) ** n_bands + prune_probability
        <= rule.miss_probability
    )


def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned():
    config = SimilarityConfig(1)
    match_rates = []
    pruned = []
    for n in range(400):
        texts = [
            " ".join(f"{n}-{i}" for i in range(start, start + 90))
            for start in (0, 10, 35)
        ]
        packed = sketch(pa.array(texts), config).field("signature").to_pylist()
        signatures = np.frombuffer(b"".join(packed), SIGNATURE_DTYPE).reshape(3, -1)
        match_rates.append(np.mean(signatures[0] == signatures[1]))
        pruned.append(
            prune_candidates(signatures, 0, np.array([1, 2]), config).tolist() == [1]
        )
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.005)
    assert np.var(match_rates) == pytest.approx(
        0.8 * 0.2 / math.prod(config.banding), rel=0.25
    )
    assert all(pruned)
