"""Tokenize a corpus into a single token stream ordered by ``doc_id``, with each document's offset."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm.frames import select_id_and_text, stored
from millwright.llm.words import (
    as_list,
    to_binary_array,
    sizes_to_offsets,
    is_space,
    slice_batches,
    get_bytes_and_offsets,
)

ID_TYPE = np.dtype("<u4")

# Limits on the word cache that each Python worker keeps between slices: about 200 MB.
MAX_REMEMBERED_WORDS = 1_300_000
MAX_CACHED_WORD_BYTES = 48

_WORDS_PER_CALL = 512
_SLICE_BYTES = 6 * 1024**2
# A space followed by Latin-1 letters, encoded as UTF-8.
_PLAIN_WORD = re.compile(rb" (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# Byte-level models map bytes that are not visible Latin-1 characters to code points starting at 256.
_BYTE_TO_UNICODE = {
    byte: chr(256 + rank)
    for rank, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_PROBE_TEXT = "It's 12.5 °C,  naïve\tcafé \n\n  Ünder_score!\r\n(x) - l'été 'll 東京 ΟΔΟΣ end.\n\nNext 1 2 "


class CachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches the result for each distinct word.

    Caching is valid if no token spans a word and the whitespace, period or comma after it. Plain words also need
    no pre-tokenization, so they can go directly to a byte-level model, with or without the leading space.
    A probe text determines which optimizations the tokenizer supports; if none, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected = next(self._ask([_PROBE_TEXT.encode()]))
        for by_word, space_prefix in (
            (True, _BYTE_TO_UNICODE[ord(" ")]),
            (True, ""),
            (True, None),
            (False, None),
        ):
            self._by_word, self._space = by_word, space_prefix
            self._remembered: dict[bytes, bytes] = {}
            if self.encode(pa.array([_PROBE_TEXT]))[0].tobytes() == expected:
                break

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(_word_boundary_mask(data) & self._by_word, True)
        is_boundary[text_offsets] = True
        split_points = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._look_up(as_list(words.dictionary)).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        encoded_words = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the most recently added entries.
            for _ in range(len(self._remembered) // 2):
                self._remembered.popitem()
        plain_indices, other_indices = [], []
        for i in cache_misses:
            (
                plain_indices
                if self._space is not None and _PLAIN_WORD.fullmatch(words[i])
                else other_indices
            ).append(i)
        for indices, encode_words in (
            (plain_indices, self._ask_model),
            (other_indices, self._ask),
        ):
            for i, ids in zip(indices, encode_words([words[i] for i in indices])):
                encoded_words[i] = ids
                if len(words[i]) <= MAX_CACHED_WORD_BYTES:
                    self._remembered[words[i]] = ids
        return pa.array(encoded_words, pa.large_binary())

    def _ask_model(self, words: list[bytes]) -> list[bytes]:
        joined = b"".join(words)
        normalizer = self._tokenizer.normalizer
        if normalizer is not None:
            joined = normalizer.normalize_str(joined.decode()).encode()
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in (
            joined.decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
            .split(_BYTE_TO_UNICODE[ord(" ")])[1:]
        ):
            ids += [token.id for token in tokenize(self._space + word)]
            offsets.append(len(ids))
        return as_list(to_binary_array(np.array(ids, ID_TYPE), np.array(offsets)))

    def _ask(self, words: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            yield from as_list(
                to_binary_array(
                    np.array(encoding.ids, ID_TYPE), sizes_to_offsets(token_counts)
                )
            )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of periods and commas after an ASCII letter, and ASCII whitespace after a visible character.

    Only printable ASCII and U+00C0 to U+07FF count as visible, since they can be identified without decoding.
    """
    after_letter, after_visible = np.zeros((2, len(data)), bool)
    after_letter[1:] = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    after_visible[1:] = data[:-1] - np.uint8(0x21) <= 0x7E - 0x21
    after_visible[2:] |= data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3
    return after_letter & (
        (data == ord(".")) | (data == ord(","))
    ) | after_visible & is_space(data)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def build_token_stream(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit, with ``end_id``).

    ``start`` is the global token offset, computed as a two-pass prefix sum. The first pass tokenizes each ``doc_id``
    range partition and keeps a running total within it. The second adds the totals of all preceding partitions.

    Null or empty text yields just ``end_id``, and text is never truncated. Null ``doc_id`` values sort first. Rows
    with a duplicate ``doc_id`` are all kept, ordered by text hash. Other columns are ignored. The tokenizer file is
    read only on the driver.
    """
    shared_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in shared_state.value:
            shared_state.value["encoder"] = CachingEncoder(
                shared_state.value["definition"]
            )
        running_total = 0
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            ids, offsets = shared_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = sizes_to_offsets(np.diff(offsets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "start": running_total + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets).cast(pa.binary()),
                }
            )
            running_total += len(ids)

    sort_keys = ["doc_id", "variant"]
    partitioned = (
        select_id_and_text(docs)
        .withColumn("variant", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    schema = "doc_id long, part int, start long, n_tokens long, ids binary"
    encoded = stored(ordered.mapInArrow(tokenize_partition, schema), "tokens")

    # There is one row per shuffle partition, which keeps both the unpartitioned window and the broadcast small.
    partition_totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = partition_totals.select(
        "part", F.zeroifnull(F.sum("total").over(preceding_window)).alias("base")
    )
    joined = encoded.join(F.broadcast(base_offsets), "part")
    return joined.select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
