"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns. The first stage drops null texts and texts with no letters, and the second deduplicates.
Every stage still accepts such rows, null ids, extra columns and empty input, as documented by its operator.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import decontamination, jaccard, language, packing, secret_scan
from millwright.llm.frames import read_table, materialize_and_clean_up
from millwright.llm.queries import END_ID, PACKING_TOKENIZER
from millwright.llm.tokens import get_tokenizer_path
from millwright.scratch import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop texts that are ambiguous or have no letters."""
    return language.filter_identified_languages(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles) and all blank texts."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any rows. Rows with null text are unchanged."""
    redacted_df = secret_scan.redact_secrets(docs, new_scratch_path(spark, "ledger"))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks packed into 4,096-token sequences. Null text yields only the end token."""
    chunks_df = packing.pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
