"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from cartlake.llm.embedding_dedup import embedding_groups
from cartlake.llm.html_extraction import extract_main_text
from cartlake.llm.mixing import assign_cyclic_weights, compute_mix_allocations
from cartlake.llm.quality_rules import apply_quality_rules
from cartlake.llm.secret_scan import KNOWN_SECRET_PATTERNS, scan_secrets
from cartlake.llm.sentence_pieces import encode_documents
from cartlake.llm.simhash import near_duplicate_groups
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    fold = crc32(col("doc_id").cast("string")) % LABEL_FOLDS
    return fold.eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity grammar to the labels, holding out one fifth for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(docs_df, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        expr("cast(score >= 0.5 AS int) AS predicted"),
        array_join("patterns", ",").alias("patterns"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and filter result, using `source` as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus known-pattern counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        parts = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(parts, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and in byte-level BPE tokens."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return compute_mix_allocations(
        docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    ).drop("budget")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")
