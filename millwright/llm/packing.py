"""Sequence packing: concatenate all documents and split the token stream into fixed-length sequences.

Only the final sequence can need padding. A document's offset in the stream determines which sequences it
spans, so the split itself needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.tokens import ID_TYPE, build_token_stream

SEQUENCE_LENGTH = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one boundary record per chunk.

    Columns: ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids`` (little-endian
    32-bit), ``doc_tokens`` (including the EOS token), ``sequence_id`` and ``offset`` within that sequence.

    A null or empty text yields one chunk containing only the EOS token; a long text spans as many sequences as needed.
    Rows with null or duplicate ids are packed too. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("n_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(sequence_length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    chunk_length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    chunks = build_token_stream(docs, tokenizer_path, eos_id).withColumn(
        "sequence_id", F.explode(sequence_ids)
    )
    return chunks.select(
        "doc_id",
        (chunk_start - doc_start).alias("start"),
        chunk_length.alias("length"),
        F.substring(
            "ids",
            (chunk_start - doc_start) * ID_TYPE.itemsize + 1,
            chunk_length * ID_TYPE.itemsize,
        ).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Replace ``ids`` in the boundary records with its checksum, ``ids_crc32``."""
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def build_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``n_tokens`` (before padding), ``ids`` and chunk ``boundaries``.

    A short sequence is padded to the full length, unless its own length is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()),
            pad_length.cast("int"),
        )
    )
    boundaries = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )
