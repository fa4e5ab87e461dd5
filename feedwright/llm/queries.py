"""Run each operator on a directory of tables and summarise the results as metrics and digests.

These reports are used to compare two runs over a corpus. The operators themselves return the full
texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from feedwright.llm.chat import format_conversations, extract_loss_texts, parse_turns
from feedwright.llm.class_lm import score_documents
from feedwright.llm.decontamination import with_overlap
from feedwright.llm.embedding_dedup import group_similar_embeddings
from feedwright.llm.jaccard_join import group_by_jaccard_similarity
from feedwright.llm.markov import fit_randomness_model, generate_labelled_samples
from feedwright.llm.packing import tokenize_into_pieces, pack_pieces
from feedwright.llm.page_diff import extract_main_text
from feedwright.llm.repeats import remove_repeated_substrings
from feedwright.llm.secret_scan import RANDOM_KIND, RULES, with_secrets
from feedwright.llm.tasks import is_in_fold
from feedwright.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces of ``docs`` with a checksum in place of their token ids.

    The vocabulary is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, EOS_TOKEN_ID)
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links, group and keep flag at a cosine similarity threshold of 0.95."""
    return group_similar_embeddings(read_table(spark, sf_dir, "embeddings"), 0.95)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), 200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, sf_dir, "documents"), is_in_fold("doc_id", 7, 2)
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the result."""
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "learned"
        ),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule matches, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = with_secrets(docs, fit_randomness_model(generate_labelled_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _array_size(filter_by_kind(RANDOM_KIND)).alias(f"n_{RANDOM_KIND}"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and the number of lines removed by diffing and by markup."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_shared",
        "n_marked",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return group_by_jaccard_similarity(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams and summarise the matching items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_overlap(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _array_size("overlap.item_ids").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, output="score").select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_label_held_out()))


def _is_label_held_out() -> Column:
    return is_in_fold("doc_id", 3, 1)


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")
