"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir), and all but the last preserve the columns of `docs`. Null
text is treated as empty but stays null, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from cartlake.llm.mixing import assign_cyclic_weights, mix_sources
from cartlake.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from cartlake.llm.secret_scan import redact_secrets
from cartlake.llm.sentence_pieces import encode_documents
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.llm.toxicity import drop_toxic
from cartlake.storage.scratch import materialize, create_scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using the grammar model fitted to the labelled data in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each SimHash group."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Documents without secrets are unchanged."""
    redacted = redact_secrets(docs.select(struct("*").alias("row"), "text"))
    n_chars = expr("if(text <=> row.text, row.n_chars, length(text))")
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their ID."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, verified by a round-trip decode."""
    return encode_documents(docs).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("secret_scans", without_secrets),
    ("source_mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
