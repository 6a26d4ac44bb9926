"""Exact top-k search by inner product.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, so the
distribution of the embeddings cannot cause skew. Each task searches one shard's ball tree for one
query block. Shards are processed in waves of increasing size. After each wave Spark merges the
results, and each query's current kth best score becomes its initial pruning threshold for the next
wave.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from eddyline.llm.ball_tree import INT64_INFO, TopKSearch
from eddyline.llm.tables import scratch, stored

WAVE_GROWTH = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Sizes of shards and query blocks (in vector components) and of tree leaves (in vectors).

    A wave is limited to ``wave_tasks`` tasks but always covers at least one shard. This bounds the
    amount of shuffle data held at once. These settings do not affect the results.
    """

    shard_values: int = 2**22
    block_values: int = 2**20
    leaf_rows: int = 128
    wave_tasks: int = 2**14


def _clean_vectors(df: DataFrame, dtype: str) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    valid = df.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid.groupBy("vec_id").agg(
        F.min("embedding").cast(f"array<{dtype}>").alias("embedding")
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = pc.list_slice(table["embedding"].combine_chunks(), 0, dim)
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), dim), values.dtype)
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _make_search_fn(k: int, dim: int, leaf_rows: int, skip_own: bool):
    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_rows = vector_rows = pa.array([], pa.int64())
        scores = block["floor"][:0]
        if len(shard) and len(block):
            vectors = _to_matrix(shard, dim)
            queries = _to_matrix(block, dim)
            excluded_rows = np.full(len(block), -1)
            if skip_own:
                excluded_rows = (
                    pc.index_in(block["vec_id"], shard["vec_id"])
                    .fill_null(-1)
                    .to_numpy()
                )
            thresholds = block["floor"].fill_null(
                -np.inf if vectors.dtype.kind == "f" else INT64_INFO.min
            )
            result = TopKSearch(
                vectors, queries, excluded_rows, thresholds.to_numpy(), k, leaf_rows
            )
            query_rows, slots = np.nonzero(result.rows >= 0)
            vector_rows = result.rows[query_rows, slots]
            scores = result.scores[query_rows, slots]
        columns = [
            block["vec_id"].take(query_rows),
            shard["vec_id"].take(vector_rows),
            scores,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _plan_waves(n_shards: int, max_wave_size: int) -> list[range]:
    waves = [range(1)]
    while (start := waves[-1].stop) < n_shards:
        waves.append(
            range(start, min(start + min(start * WAVE_GROWTH, max_wave_size), n_shards))
        )
    return waves


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact
    integers if both have integer embeddings, and doubles otherwise. Ties go to the smaller
    ``vec_id``. With ``skip_own``, the vector with the same id as the query is excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors, including
    empty ones, are zero-padded. If there are fewer than ``k`` vectors, a query returns all of them,
    or no rows if there are none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    dtype = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    query_id_type, vec_id_type = (
        df.schema["vec_id"].dataType.simpleString() for df in (queries, vectors)
    )
    schema = f"query_id {query_id_type}, vec_id {vec_id_type}, score {dtype}"

    with scratch(spark) as materialize:
        vectors, queries = materialize(_clean_vectors(vectors, dtype)), materialize(
            _clean_vectors(queries, dtype)
        )
        n_vectors, dim = vectors.selectExpr(
            "count(*)", "greatest(max(size(embedding)), 1)"
        ).first()
        n_blocks = max(
            math.ceil(queries.count() * (dim + k) / sharding.block_values), 1
        )
        n_shards = max(
            math.ceil(n_vectors * dim / sharding.shard_values),
            math.ceil(spark.sparkContext.defaultParallelism / n_blocks),
        )
        shards = vectors.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(vec_id), {n_shards}))")
        )
        blocks = queries.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(vec_id), {n_blocks}))")
        )
        search = _make_search_fn(k, dim, sharding.leaf_rows, skip_own)

        top_matches = _rank_top_k(spark.createDataFrame([], schema).limit(0), k)
        for wave in _plan_waves(n_shards, max(sharding.wave_tasks // n_blocks, 1)):
            thresholds = top_matches.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            wave_queries = blocks.join(thresholds, "vec_id", "left").withColumn(
                "shard", F.expr(f"explode(sequence({wave[0]}, {wave[-1]}))")
            )
            wave_vectors = shards.filter(
                F.col("shard").between(wave[0], wave[-1])
            ).withColumn("block", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
            cogrouped = wave_vectors.groupBy("shard", "block").cogroup(
                wave_queries.groupBy("shard", "block")
            )
            merged = _rank_top_k(
                cogrouped.applyInArrow(search, schema).union(top_matches.drop("rank")),
                k,
            )
            top_matches = (
                materialize(merged) if wave.stop < n_shards else stored(merged)
            )
    return top_matches
