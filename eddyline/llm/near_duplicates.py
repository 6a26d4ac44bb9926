"""Near-duplicate detection by MinHash banding, Bayesian pruning and exact verification.

Candidate pairs are never materialized. Exact duplicates are removed first. Texts that share an LSH
bucket with another text are partitioned into chunks of bounded size. Each task compares the texts
of a tile (one chunk or a pair of chunks) and returns only a spanning forest.

1. Assign each text to the chunk of the shortest text it shares a bucket with, then find the edges
   within each chunk. A large cluster is split into many chunks, and its most frequent anchors are
   replicated to all of them, so the cluster is merged with work proportional to its size.
2. A bucket is unresolved if it spans multiple chunks and multiple components. In oversized buckets,
   prune texts that share too few shingles with other components to form an edge, such as pages
   built from the same template. This count is exact and also takes linear time.
3. Compare the chunks of the unresolved buckets pairwise, skipping pairs from the same component.
   This finds every remaining edge, at a cost of the product of the numbers of unresolved texts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.llm.components import connected_components
from eddyline.llm.minhash import (
    SKETCH_SCHEMA,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    link_tile,
    shingle_hashes,
    sketch,
)
from eddyline.llm.tables import Store, only, row_key, scratch, stored, without
from eddyline.llm.tasks import apply_text_kernel, sanitize_text
from eddyline.operators.slices import deterministic_uniform

# A text's weight is its byte length plus TEXT_OVERHEAD, which caps a chunk at about 250 texts.
CHUNK_BYTES = 2**21
TEXT_OVERHEAD = 2**13
CROWDED_BUCKET = 64
LINKABLE = "digest IS NOT NULL AND doc_id IS NOT NULL"


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return the row with the smallest non-null id for each distinct shingle set."""
    first_row = F.min(
        F.struct(
            F.col("doc_id").alias("node"),
            "row_key",
            "weight",
            "n_shingles",
            "signature",
        )
    )
    deduplicated = (
        sketches.filter(LINKABLE).groupBy("digest").agg(first_row.alias("first"))
    )
    return deduplicated.select("digest", "first.*")


def _links_by_id(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return edges from each id with multiple shingle sets to the nodes representing those sets."""
    linkable = sketches.filter(LINKABLE).select("doc_id", "digest")
    has_multiple_digests = F.min(F.xxhash64("digest")) < F.max(F.xxhash64("digest"))
    reused_ids = (
        linkable.groupBy("doc_id")
        .agg(has_multiple_digests.alias("differ"))
        .filter("differ")
    )
    edges = linkable.join(reused_ids, "doc_id").join(sets, "digest")
    return edges.selectExpr("doc_id AS node", "node AS other")


def _assign_buckets(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign each ``node`` to an LSH ``bucket`` per band, dropping singleton buckets.

    A bucket's ``anchor`` is the node with the ``shortest`` text.
    """
    n_bands = similarity.banding[0]
    band_bytes = similarity.banding[1] * SIGNATURE_DTYPE.itemsize
    banded = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    bucket_key = (
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    # The fraction breaks ties between texts of equal length consistently across buckets.
    length = F.col("n_shingles") + deterministic_uniform("node") / 2
    members = banded.select(
        "node", F.expr(bucket_key).alias("bucket"), length.alias("length")
    )
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", "length").alias("anchor"),
        F.min("length").alias("shortest"),
        F.count("*").alias("n"),
    )
    return store(
        members.drop("length").join(store(buckets.filter("n > 1").drop("n")), "bucket")
    )


def _assign_chunks(node_groups: DataFrame, chunk_bytes: int, store: Store) -> DataFrame:
    """Hash-partition each group (``home``) into ``parts`` chunks based on its total ``weight``."""
    node_groups = store(node_groups)
    part_counts = node_groups.groupBy("home").agg(
        F.ceil(F.sum("weight") / chunk_bytes).alias("parts")
    )
    with_parts = node_groups.join(
        store(part_counts.filter("parts > 1")), "home", "left"
    ).fillna({"parts": 1})
    part_index = F.pmod(F.xxhash64("node"), F.col("parts"))
    return with_parts.withColumn("chunk", F.xxhash64("home", part_index))


def _assign_first_pass_tiles(
    members: DataFrame, chunks: DataFrame, n_bands: int
) -> DataFrame:
    """Assign each node to its chunk's tile and replicate frequent anchors to other tiles.

    An anchor is replicated to every chunk with at least ``n_bands`` memberships in its buckets. A
    node is in at most ``n_bands`` buckets, so a chunk never has more replicas than nodes.
    """
    anchor_counts = members.groupBy("chunk", F.col("anchor").alias("node")).count()
    replicas = anchor_counts.filter(F.col("count") >= n_bands).select("node", "chunk")
    assignments = chunks.select("node", "chunk").union(replicas).distinct()
    return assignments.selectExpr(
        "node", "chunk AS near_chunk", "chunk AS far_chunk", "false AS far"
    )


def _filter_unresolved_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Keep members of buckets spanning multiple chunks and components, adding bucket ``size``."""
    members = store(members.drop("size"))
    is_unresolved = (
        "min(chunk) < max(chunk) AND min(component) < max(component) AS open"
    )
    buckets = members.groupBy("bucket").agg(
        F.expr(is_unresolved), F.count("*").alias("size")
    )
    return store(members.join(store(buckets.filter("open")), "bucket").drop("open"))


def _chunk_shingles(sets: pa.Table) -> pa.Table:
    """Return a chunk's distinct shingles, each with the min and max component containing it."""
    hashes = sets["hashes"].combine_chunks()
    parent_rows = sets.select(["chunk", "component"]).take(
        hashes.value_parent_indices()
    )
    grouped = parent_rows.append_column("shingle", hashes.flatten()).group_by(
        ["chunk", "shingle"]
    )
    return grouped.aggregate([("component", "min"), ("component", "max")])


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Keep members that could match a text from another component in their bucket.

    The intersection with such a text is bounded by the shingles that also occur in other
    components, and that text is at least as long as the bucket's anchor. Shingles are deduplicated
    per chunk first, so similar texts do not all shuffle the same ones.
    """
    hashes = apply_text_kernel(
        lambda batch: shingle_hashes(batch, similarity), "array<bigint>"
    )
    group_cols = ["chunk", "component"]
    member_texts = texts.join(members.select("node", *group_cols).distinct(), "node")
    sets = store(
        member_texts.select("node", *group_cols, "n_shingles", hashes.alias("hashes"))
    )
    id_type = sets.schema["component"].dataType.simpleString()
    schema = f"chunk bigint, shingle bigint, component_min {id_type}, component_max {id_type}"
    shingles = store(sets.groupBy("chunk").applyInArrow(_chunk_shingles, schema))
    spans_components = F.expr("min(component_min) < max(component_max) AS differ")
    shared_shingles = store(
        shingles.groupBy("shingle").agg(spans_components).filter("differ")
    )
    shared_by_chunk = shingles.join(shared_shingles, "shingle").groupBy("chunk")
    n_common = F.size(F.array_intersect("common", "hashes"))
    counts = (
        sets.join(
            shared_by_chunk.agg(F.collect_list("shingle").alias("common")), "chunk"
        )
        .groupBy("node")
        .agg(F.sum(n_common).alias("n_common"), F.min("n_shingles").alias("n"))
    )
    min_union_size = "n + greatest(floor(shortest) - n_common, 0)"
    candidates = members.join(counts, "node").filter(
        f"100 * n_common >= {similarity.percent} * ({min_union_size})"
    )
    return candidates.select(*members.columns)


def _assign_second_pass_tiles(
    members: DataFrame, nodes: DataFrame, chunk_bytes: int, store: Store
) -> DataFrame:
    """Pair each node with every chunk that may hold a same-bucket node from another component.

    A component larger than one chunk forms its own group (``home``): its chunks need not be
    compared with each other, and are paired with other groups as whole chunks. Every other node is
    grouped by the component of its largest bucket's anchor, which keeps a large bucket, and all
    neighbors of a large cluster, in few groups.
    """
    components = nodes.groupBy("component").agg(
        (F.sum("weight") > chunk_bytes).alias("settled")
    )
    largest_bucket_anchors = members.groupBy("node").agg(
        F.max(F.struct("size", "anchor"))["anchor"].alias("anchor")
    )
    node_groups = (
        largest_bucket_anchors.join(
            nodes.selectExpr("node AS anchor", "component AS host"), "anchor"
        )
        .join(nodes, "node")
        .join(store(components.filter("settled")), "component", "left")
        .fillna({"settled": False})
        .selectExpr(
            "node",
            "weight",
            "struct(settled, if(settled, component, host) AS id) AS home",
        )
    )
    chunks = _assign_chunks(node_groups, chunk_bytes, store)
    chunked_members = members.select("node", "bucket").join(chunks, "node")
    dedup_exprs = [
        "bucket",
        "home",
        "parts",
        "chunk",
        "if(home.settled, NULL, node) AS node",
    ]
    chunked_members = store(chunked_members.selectExpr(*dedup_exprs).distinct())
    bucket_groups = store(
        chunked_members.selectExpr("bucket", "home AS mates", "parts").distinct()
    )
    return (
        chunked_members.drop("parts")
        .join(bucket_groups, "bucket")
        .filter("home != mates OR NOT home.settled")
        .select("node", "chunk", "mates", "parts")
        .distinct()
        .join(
            chunks.filter("home.settled").selectExpr("chunk", "node AS member"),
            "chunk",
            "left",
        )
        .withColumn("node", F.coalesce("node", "member"))
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        .withColumn("met", F.xxhash64("mates", "part"))
        .selectExpr(
            "node",
            "least(chunk, met) AS near_chunk",
            "greatest(chunk, met) AS far_chunk",
            "chunk > met AS far",
        )
    )


def _links(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    id_type = texts.schema["node"].dataType.simpleString()
    # Pin the partition count: AQE would coalesce small partitions by size, not by compute cost.
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = seats.join(texts, "node").repartition(
        n_partitions, "near_chunk", "far_chunk"
    )
    return partitioned.groupBy("near_chunk", "far_chunk").applyInArrow(
        lambda tile: link_tile(tile, similarity), f"node {id_type}, other {id_type}"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("other", "node")).drop("other")


def _cluster_nodes(
    docs: DataFrame,
    sets: DataFrame,
    initial_edges: DataFrame,
    similarity: SimilarityConfig,
    chunk_bytes: int,
    store: Store,
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, returned as ``other``."""
    members = _assign_buckets(sets, similarity, store)
    node_groups = members.groupBy("node").agg(
        F.min_by("anchor", "shortest").alias("home")
    )
    candidates = store(sets.drop("digest").join(node_groups, "node"))
    texts = only(docs.select("doc_id", "text"), candidates).select(
        row_key(), sanitize_text().alias("text")
    )
    texts = texts.dropDuplicates(["row_key"]).join(candidates, "row_key")
    texts = store(texts.select("node", "n_shingles", "signature", "text"))

    nodes = candidates.groupBy("node", "home").agg(F.sum("weight").alias("weight"))
    chunks = _assign_chunks(nodes, chunk_bytes, store)
    members = members.join(chunks.select("node", "chunk"), "node")
    assignments = _assign_first_pass_tiles(members, chunks, similarity.banding[0])
    edges = _links(
        assignments.withColumn("component", F.col("node")), texts, similarity
    )
    components = connected_components(edges.union(initial_edges), store)

    nodes = _with_component(chunks.select("node", "weight"), components)
    members = _filter_unresolved_buckets(
        members.join(nodes.select("node", "component"), "node"), store
    )
    is_oversized = F.col("size") > CROWDED_BUCKET
    if not members.filter(is_oversized).isEmpty():
        link_candidates = _filter_link_candidates(
            members.filter(is_oversized), texts, similarity, store
        )
        members = _filter_unresolved_buckets(
            members.filter(~is_oversized).union(link_candidates), store
        )
    if members.isEmpty():
        return components
    assignments = _with_component(
        _assign_second_pass_tiles(members, nodes, chunk_bytes, store), components
    )
    return connected_components(
        components.union(_links(assignments, texts, similarity)), store
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, chunk_bytes: int
) -> DataFrame:
    sketched = docs.select(
        "doc_id",
        row_key(),
        (F.octet_length("text") + TEXT_OVERHEAD).alias("weight"),
        apply_text_kernel(lambda texts: sketch(texts, similarity), SKETCH_SCHEMA).alias(
            "sketch"
        ),
    )
    with scratch(docs.sparkSession) as materialize:
        sketches = materialize(
            sketched.select("doc_id", "row_key", "weight", "sketch.*")
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_files = max(len(sketches.inputFiles()), parallelism)

        def store(df: DataFrame) -> DataFrame:
            """Materialize ``df`` in at most ``n_files`` files; no later table exceeds the corpus."""
            return materialize(df.coalesce(n_files))

        sets = store(_deduplicate_sketches(sketches))
        components = _cluster_nodes(
            docs, sets, _links_by_id(sketches, sets), similarity, chunk_bytes, store
        )
        digest_components = _with_component(
            sets.select("digest", "node"), components
        ).drop("node")
        # Unlinkable rows use their row key as the join key to avoid skew.
        join_key = "coalesce(if(doc_id IS NOT NULL, digest, NULL), binary(concat('row ', row_key)))"
        joined = sketches.withColumn("digest", F.expr(join_key)).join(
            digest_components, "digest", "left"
        )
        component_id = "coalesce(component, doc_id) AS component_id"
        return stored(
            joined.selectExpr("row_key", "doc_id", "n_shingles", component_id)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components by ``similarity``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size has a single shingle of all its words. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the component) and ``kept`` (whether that is the document's
    own id). ``chunk_bytes`` bounds the memory per task and does not affect the result.

    Returns one row per input row, including duplicates. Rows with a null id or a null, empty or
    blank text match nothing and are kept. Texts that share an id share their edges. Texts are
    compared in full regardless of length, and the threshold is inclusive. Other columns are
    ignored.
    """
    clustered = _cluster_documents(docs, similarity, chunk_bytes).drop("row_key")
    return clustered.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON form sorts first.
    """
    is_kept = F.expr("every(doc_id <=> component_id) AS kept")
    grouped = _cluster_documents(docs, similarity, chunk_bytes).groupBy("row_key")
    duplicate_keys = stored(
        grouped.agg(is_kept, F.count("*").alias("n")).filter("n > 1 OR NOT kept")
    )
    unique_docs = without(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = only(docs, repeated_keys).select(
        row_key(), F.struct("*").alias("row")
    )
    deduplicated = repeated_rows.groupBy("row_key").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
