"""Tests for tokenization, sequence packing and token files, using full-text tokenization as the reference."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from millwright.llm import packing, queries, tokens
from millwright.llm.queries import END_ID, PACKING_TOKENIZER, STORAGE_TOKENIZER
from millwright.llm.token_files import (
    TokenFiles,
    read_index,
    read_token_files,
    write_token_files,
)
from millwright.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_sample_rows

LONG_DOCUMENT = (5, "a long text, " * 20_000)
# Synthetic fragments that exercise the tokenizers' word boundary handling.
FRAGMENTS = [
    *" \n\t\r\xa0\u2003\x85.,'-aZ7é×Σİ\u0301東😀\0",
    *("  ", "'s", "'ll", "word", " größe", " àÿí", " ÉTÉ", "<|endoftext|>"),
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_to_bytes(name, text):
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
    ).tobytes()


def assert_matches_tokenizer(tokenizer, texts):
    encoder = CachingEncoder(tokenizer.to_str())
    for batch in (texts[::2], texts):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    assert_matches_tokenizer(
        library(name),
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)],
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_tokenizer(tokenizer, ["One, two.\nThree", "", "x"])


def test_packing_includes_each_token_once_and_fills_sequences(spark):
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    pieces_df = packing.pack_documents(
        documents(spark, rows),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_ID,
        sequence_length=100,
    )
    global_offset, reassembled_docs = 0, []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 100)
        if piece.start == 0:
            reassembled_docs.append([piece.doc_id, b"", piece.doc_tokens])
        assert (
            4 * piece.start == len(reassembled_docs[-1][1])
            and 0 < piece.length <= 100 - piece.offset
        )
        reassembled_docs[-1][1] += piece.ids
        global_offset += piece.length
    expected = [
        [doc_id, ids, len(ids) // 4]
        for doc_id, text in rows
        for ids in [encode_to_bytes(PACKING_TOKENIZER, text)]
    ]
    assert sorted(reassembled_docs, key=repr) == sorted(expected, key=repr)

    sequences = (
        packing.build_sequences(pieces_df, pad_id=9, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    padding = np.full(-global_offset % 100, 9, "<u4").tobytes()
    assert (
        padding
        and b"".join(row.ids for row in sequences)
        == b"".join(ids for _, ids, _ in reassembled_docs) + padding
    )


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = packing.pack_documents(
        documents(spark, [(1, "a b c")]), get_tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    (sequence,) = packing.build_sequences(pieces_df, pad_id=0).collect()
    assert (sequence.n_tokens, len(sequence.ids), sequence.boundaries) == (
        4,
        16,
        [(0, 4, 1, 0)],
    )


def test_packed_pieces_match_reference_on_sample(spark, tiny_sample):
    expected, global_offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(tiny_sample, "documents", "doc_id", "text")
    ):
        ids = encode_to_bytes(PACKING_TOKENIZER, text)
        start = 0
        while piece := ids[4 * start : 4 * (start + 4096 - global_offset % 4096)]:
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece) // 4,
                    zlib.crc32(piece),
                    len(ids) // 4,
                    *divmod(global_offset, 4096),
                )
            )
            start = start + len(piece) // 4
            global_offset = global_offset + len(piece) // 4
    assert_rows_equal(queries.packed_pieces(spark, tiny_sample), expected)


def test_token_files_round_trip_sample_and_dictionary_improves_compression(
    spark, sample, tmp_path
):
    rows = sorted(read_sample_rows(sample, "documents", "doc_id", "text"))
    encoded_docs = [encode_to_bytes(STORAGE_TOKENIZER, text) for _, text in rows]
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert_rows_equal(queries.stored_tokens(spark, sample, str(tmp_path)), expected)

    index = read_index(spark, str(tmp_path)).orderBy("file", "byte_offset").collect()
    assert [entry.doc_id for entry in index] == [doc_id for doc_id, _ in rows]
    size_without_dictionary = sum(
        len(zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))
        for ids in encoded_docs
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.zst"))
        < 0.9 * size_without_dictionary
    )
    (stored_ids,) = TokenFiles.open(str(tmp_path)).documents(
        index[77].file, [(index[77].byte_offset, index[77].byte_length)]
    )
    assert stored_ids.astype("<u4").tobytes() == encoded_docs[77]


def test_token_files_round_trip_edge_cases_and_detect_corruption(spark, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows),
        output_dir,
        get_tokenizer_path(STORAGE_TOKENIZER),
        END_ID,
    )
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id].append((doc_id, encode_to_bytes(STORAGE_TOKENIZER, text)))
    assert_rows_equal(
        read_token_files(spark, output_dir).select("doc_id", "ids"),
        sum(expected.values(), []),
    )
    filtered_index_df = read_index(spark, output_dir).filter("doc_id = 9005")
    assert_rows_equal(
        read_token_files(spark, output_dir, filtered_index_df).select("doc_id", "ids"),
        expected[9005],
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows),
            output_dir,
            get_tokenizer_path(STORAGE_TOKENIZER),
            END_ID,
        )
    Path(output_dir, "dictionary.zdict").write_bytes(b"made-up damage")
    with pytest.raises(ValueError, match="does not belong"):
        read_token_files(spark, output_dir)


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = get_tokenizer_path(STORAGE_TOKENIZER)
    assert_rows_equal(packing.pack_documents(empty_df, tokenizer_path, END_ID), [])
    write_token_files(empty_df, str(tmp_path), tokenizer_path, END_ID)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
