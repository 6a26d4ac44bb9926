"""Preprocess raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, so extra columns of any name pass through. Every column
is nullable, and null text is treated as empty. Text is never truncated. Empty input produces empty
output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from eddyline.llm import bpe
from eddyline.llm.decontamination import drop_contaminated
from eddyline.llm.near_duplicates import drop_near_duplicates
from eddyline.llm.queries import BPE_RANKS
from eddyline.llm.secret_examples import generate_synthetic_findings
from eddyline.llm.secret_scan import fit_secret_model, redact_secrets
from eddyline.llm.tables import read_table, stored
from eddyline.llm.toxicity import drop_toxic, fit_toxicity_model, join_labels
from eddyline.llm.vocabularies import vocabulary_path
from eddyline.session import build_session, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop rows scoring >= 0.5.

    If no training example is toxic, nothing is dropped. Duplicate rows are all kept or all dropped.
    """
    training_df = join_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(training_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 80% five-word shingle overlap and keep the smallest id per cluster.

    Duplicate rows are deduplicated. Documents with no words or no id skip clustering and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` without dropping any rows."""
    return redact_secrets(docs, fit_secret_model(generate_synthetic_findings(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    encoded_df = bpe.encode(docs, bpe.read_ranks(vocabulary_path(BPE_RANKS)))
    return encoded_df.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new directory ``<output_dir>/<stage>``."""
    output_dir = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUTPUT")
    run(build_session("corpus pipeline"), *sys.argv[1:])
