"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the columns of
``docs``, regardless of their names. Null or empty text passes every filter, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from feedwright.llm.decontamination import with_overlap
from feedwright.llm.jaccard_join import drop_near_duplicates
from feedwright.llm.markov import fit_randomness_model, generate_labelled_samples
from feedwright.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    read_table,
    train_toxicity_model,
)
from feedwright.llm.secret_scan import redact_secrets
from feedwright.llm.toxicity import with_toxicity
from feedwright.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = with_toxicity(_wrap_documents(docs), model)
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    scored = with_overlap(_wrap_documents(docs), read_table(spark, sf_dir, "benchmark"))
    return scored.filter("NOT overlap.contaminated").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if present."""
    redacted = redact_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``doc`` struct to avoid collisions with added columns."""
    return docs.select("text", struct("*").alias("doc"))
