"""Corpus jobs that each apply one operator to a table in a data folder and summarize the result.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``toxic``), ``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and
``pages`` (``page_id``, ``url``, ``html``). Long lists are reported as digests so that runs are
cheap to compare; the operators return the full lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm import bpe, warc
from eddyline.llm.decontamination import find_contamination
from eddyline.llm.languages import fit_language_model, identify_languages
from eddyline.llm.licenses import scan_licenses
from eddyline.llm.minhash import SimilarityConfig
from eddyline.llm.near_duplicates import find_near_duplicates
from eddyline.llm.secret_examples import generate_synthetic_findings
from eddyline.llm.secret_patterns import RULE_PATTERNS
from eddyline.llm.secret_scan import fit_secret_model, scan_secrets
from eddyline.llm.tables import read_table
from eddyline.llm.token_counts import UnigramCounter, count_tokens
from eddyline.llm.toxicity import fit_toxicity_model, join_labels, score_toxicity
from eddyline.llm.training import in_fold
from eddyline.llm.vector_search import top_k
from eddyline.llm.vocabularies import vocabulary_path
from eddyline.session import resolve_output_folder

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"
# Maps phrases that explicitly name a license to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _to_sorted_csv(values: Column | str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matching benchmark items by 10-gram overlap."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_to_sorted_csv(F.col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(vocabulary_path(BPE_RANKS, tokenizer_dir))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` neighbors of every 100th embedding by fixed-point inner product."""
    fixed_point = "if(abs(double(x)) < double('inf'), floor(1024 * double(x)), NULL)"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {fixed_point}) AS embedding"
    )
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"), k)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    counter = UnigramCounter.from_sentencepiece(
        vocabulary_path(SCORED_PIECES, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans: a summary of rule matches, and the full list.

    A rule's span covers its entire match, so an assignment's span includes the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs)), with_names=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*RULE_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions by name or contains a notice for.

    ``score`` is the highest fraction of a notice contained in a matching block, or 0 if none match.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_NAMES
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").cast("bigint").alias("first_word"),
        F.array_max("places.start").cast("bigint").alias("last_word"),
        _to_sorted_csv("places.label").alias("base_labels"),
        _to_sorted_csv(F.concat("places.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive at ``output``, then read it back and list its records."""
    output_dir = resolve_output_folder(spark, output)
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archive(spark, output_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page AS refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 80% over four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(join_labels(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
