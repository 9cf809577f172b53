"""Predefined corpus jobs. Each applies one operator, with standard settings, to a full table in a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    main_text,
    packing,
    quotations,
    secret_scan,
    suffixes,
    token_files,
)
from millwright.llm.frames import read_table
from millwright.llm.tokens import get_tokenizer_path
from millwright.scratch import new_scratch_path

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
NEAR_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(words=3, percent=90)
FOLDS, HELD_OUT_FOLD = 4, 2


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each embedding's matches (cosine similarity >= 0.9), its group, and whether it is the representative."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, source, "embeddings")
    )


def close_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 90% on three-word shingles."""
    return jaccard.find_near_duplicate_groups(
        read_table(spark, source, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document and report the removed spans."""
    return suffixes.remove_repeated_passages(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(documents, benchmark)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.with_checksums(
        packing.pack_documents(
            read_table(spark, source, "documents"), tokenizer_path, END_ID
        )
    )


def stored_tokens(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return each one's position and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path(STORAGE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, source, "documents"), folder, tokenizer_path, END_ID
    )
    reloaded = token_files.read_token_files(spark, folder)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_report(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and the spans for all rules.

    An assignment's span includes the variable name. Reuse the same ``ledger`` folder across runs to scan incrementally.
    """
    ledger = ledger or new_scratch_path(spark, "ledger")
    findings = secret_scan.find_secrets(
        read_table(spark, source, "documents"), ledger, rules=secret_scan.REPORT_RULES
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, source, "pages")
    return main_text.extract_main_text(pages, main_text.train_block_classifier(pages))


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation in reply order with quoted text removed, both as messages and as a single transcript."""
    return quotations.build_transcripts(
        quotations.thread_messages(read_table(spark, source, "conversations"))
    )
