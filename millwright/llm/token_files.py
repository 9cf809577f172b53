"""Compressed on-disk storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, so all share one trained Zstandard dictionary. Directory layout:

- ``dictionary.zdict``: the compression dictionary.
- ``tokens-<start>.zst``: one frame per document, in ``doc_id`` order. File names sort in the same order.
- ``index``: a Parquet table with each document's ``file``, ``byte_offset`` and ``byte_length``.
- ``manifest.json``: the dictionary's SHA-256 and the token id dtype. Written last, as the commit marker.

Executors access the directory through PyArrow, so it can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright import files
from millwright.llm.frames import hash_fraction
from millwright.llm.tokens import ID_TYPE, build_token_stream
from millwright.llm.words import sizes_to_offsets, run_start_mask, get_bytes_and_offsets
from millwright.scratch import temporary_scratch

DICTIONARY_BYTES = 112 * 1024
DICTIONARY_SAMPLES = 3000
# A dictionary only helps until a frame has built up its own history, so longer samples do not improve training.
IDS_PER_SAMPLE = 2048

_DICTIONARY = "dictionary.zdict"
_INDEX = "index"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, file string, byte_offset long, byte_length long"
_IDS_PER_BATCH = 2**21


class TokenFiles(NamedTuple):
    """A directory of token files and the metadata to decode them. Usable without Spark, e.g. in a data loader."""

    folder: str
    dictionary: bytes
    id_type: str

    @classmethod
    def open(cls, folder: str) -> TokenFiles:
        """Open a token directory. Raises if the write is incomplete or the dictionary checksum does not match."""
        manifest = json.loads(_read_bytes(folder, _MANIFEST))
        dictionary = _read_bytes(folder, _DICTIONARY)
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} does not belong to its token files."
            )
        return cls(folder, dictionary, manifest["id_type"])

    def documents(
        self, file: str, byte_ranges: list[tuple[int, int]]
    ) -> Iterator[np.ndarray]:
        """Yield the token ids of the frames in ``file`` at the given ``(byte_offset, byte_length)`` index ranges."""
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )
        file_system, path = _resolve_path(self.folder, file)
        with file_system.open_input_file(path) as source:
            for offset, length in byte_ranges:
                yield np.frombuffer(
                    decompressor.decompress(source.read_at(length, offset)),
                    self.id_type,
                )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_samples: int = DICTIONARY_SAMPLES,
    level: int = 3,
) -> None:
    """Tokenize every document and write the token ids to ``folder``, which must be new or empty.

    The dictionary is trained on at most ``dictionary_samples`` documents sampled from the whole corpus.

    Null or empty text is stored as just ``end_id``, and long text is not truncated. Every row is stored, with null
    ``doc_id`` values first and duplicates adjacent. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.has_data_files(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    with temporary_scratch(spark):
        tokens_df = build_token_stream(docs, tokenizer_path, end_id)
        target = TokenFiles(
            folder, _train_dictionary(tokens_df, id_type, dictionary_samples), id_type
        )
        _write(folder, _DICTIONARY, target.dictionary)
        index_df = tokens_df.mapInArrow(
            lambda batches: _write_frames(batches, target, level), _INDEX_SCHEMA
        )
        index_df.write.parquet(files.join(folder, _INDEX))
    digest = hashlib.sha256(target.dictionary).hexdigest()
    _write(
        folder,
        _MANIFEST,
        json.dumps(
            {"dictionary_sha256": digest, "id_type": id_type, "end_id": end_id}
        ).encode(),
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document index: ``doc_id``, ``start``, ``n_tokens``, ``file``, ``byte_offset``, ``byte_length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(files.join(folder, _INDEX))


def read_token_files(
    spark: SparkSession, folder: str, index_df: DataFrame | None = None
) -> DataFrame:
    """Read token files into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit) columns.

    To read a subset of documents, pass their ``read_index`` rows as ``index_df``; only those frames are read.
    """
    source = TokenFiles.open(files.qualify_path(spark, folder))
    index_df = read_index(spark, folder) if index_df is None else index_df
    # Index rows are much smaller than the frames they point to, so Spark must not coalesce partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_index_df = index_df.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return sorted_index_df.mapInArrow(
        lambda batches: _read_frames(batches, source), schema
    )


def _train_dictionary(tokens_df: DataFrame, id_type: str, max_samples: int) -> bytes:
    draw = hash_fraction("start")
    sampled = tokens_df.filter(draw * tokens_df.count() < max_samples)
    prefixes = sampled.select(
        draw.alias("draw"),
        F.substring("ids", 1, IDS_PER_SAMPLE * ID_TYPE.itemsize).alias("ids"),
    )
    sample_rows = prefixes.orderBy("draw").take(max_samples)
    samples = [
        np.frombuffer(row.ids, ID_TYPE).astype(id_type).tobytes() for row in sample_rows
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _write_frames(
    batches: Iterator[pa.RecordBatch], target: TokenFiles, level: int
) -> Iterator[pa.RecordBatch]:
    """Write one file per contiguous run of documents in a batch, and yield its index rows."""
    dictionary = zstandard.ZstdCompressionDict(target.dictionary)
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    for batch in batches:
        ids = get_bytes_and_offsets(batch["ids"])[0].view(ID_TYPE)
        starts, id_offsets = batch["start"].to_numpy(), sizes_to_offsets(
            batch["n_tokens"].to_numpy()
        )
        split_points = [
            *np.flatnonzero(run_start_mask(starts - id_offsets[:-1])),
            batch.num_rows,
        ]
        for first, end in zip(split_points, split_points[1:]):
            arrays = (
                ids[id_offsets[row] : id_offsets[row + 1]].astype(target.id_type)
                for row in range(first, end)
            )
            frames = [compressor.compress(array.tobytes()) for array in arrays]
            name = f"tokens-{starts[first]:018d}.zst"
            _write(target.folder, name, b"".join(frames))
            offsets = sizes_to_offsets(np.array([len(frame) for frame in frames]))
            locations = {
                "file": [name] * len(frames),
                "byte_offset": offsets[:-1],
                "byte_length": np.diff(offsets),
            }
            yield pa.record_batch(
                {key: batch[key][first:end] for key in ("doc_id", "start", "n_tokens")}
                | locations
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], source: TokenFiles
) -> Iterator[pa.RecordBatch]:
    index_rows = (entry for batch in batches for entry in batch.to_pylist())
    for (file, _), group in groupby(
        index_rows, lambda entry: (entry["file"], entry["start"] // _IDS_PER_BATCH)
    ):
        entries = list(group)
        arrays = list(
            source.documents(
                file,
                [(entry["byte_offset"], entry["byte_length"]) for entry in entries],
            )
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array([entry["doc_id"] for entry in entries], pa.int64()),
                "start": [entry["start"] for entry in entries],
                "n_tokens": [len(ids) for ids in arrays],
                "ids": [ids.astype(ID_TYPE).tobytes() for ids in arrays],
            }
        )


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    path = f"{folder.rstrip('/')}/{name}"
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _read_bytes(folder: str, name: str) -> bytes:
    file_system, path = _resolve_path(folder, name)
    with file_system.open_input_file(path) as source:
        return source.read()


def _write(folder: str, name: str, content: bytes) -> None:
    """Write to a temporary file and rename it once complete. A retried task overwrites it with identical bytes."""
    file_system, path = _resolve_path(folder, name)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{name}.{uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as sink:
        sink.write(content)
    file_system.move(temp_path, path)
