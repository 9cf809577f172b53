"""Tests for language identification: holdout accuracy, error-correcting codes, and ambiguous texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.llm import queries
from millwright.llm.language import (
    LanguageModel,
    identify_languages,
    filter_identified_languages,
    make_codewords,
    train_language_model,
)
from tests.comparison import assert_rows_equal, table_to_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_sample_rows


def generate_synthetic_text(rng, language, num_words=40):
    """Generate text in a synthetic language with six letters, four of them shared with the next language."""
    letters = [chr(ord("а") + 2 * language + offset) for offset in range(6)]
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(num_words))


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    rows = sorted(read_sample_rows(sample, "documents", "doc_id", "text", "lang"))
    holdout_mask = [zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in rows]
    result = sorted(table_to_tuples(queries.document_languages(spark, sample)))
    assert [row[1] for row in result] == holdout_mask and all(
        0 <= row[3] <= 1 for row in result
    )
    assert (
        np.mean(
            [
                prediction[2] == row[2]
                for prediction, row in zip(result, rows)
                if prediction[1]
            ]
        )
        >= 0.98
    )

    ids, texts, labels = zip(*rows)
    corrupted_labels = [
        "xx" if is_holdout else label for label, is_holdout in zip(labels, holdout_mask)
    ]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": corrupted_labels}),
        tmp_path / "documents.parquet",
    )
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)), result, tolerance=1e-5
    )


def test_classifies_many_languages_and_flags_mixed_text_as_ambiguous(spark):
    rng = random.Random(1)
    languages = [0] * 2000 + list(range(1, 10)) * 40
    train_rows = [
        (doc_id, generate_synthetic_text(rng, language), f"l{language}")
        for doc_id, language in enumerate(languages)
    ]
    model = train_language_model(documents(spark, train_rows), max_training_rows=400)
    test_rows = [
        (language, generate_synthetic_text(rng, language)) for language in range(10)
    ]
    test_rows.append(
        (
            10,
            generate_synthetic_text(rng, 0, 300)
            + " "
            + generate_synthetic_text(rng, 9, 50_000),
        )
    )
    test_rows.append(
        (
            11,
            " ".join(
                generate_synthetic_text(rng, language, 1) for language in range(10)
            ),
        )
    )
    test_rows.append((12, "ไม่เคยเห็น"))
    result = {
        row.doc_id: row
        for row in identify_languages(documents(spark, test_rows), model).collect()
    }
    assert [result[doc_id].lang_pred for doc_id in range(11)] == [
        f"l{language}" for language in [*range(10), 9]
    ]
    assert [doc_id for doc_id, row in sorted(result.items()) if row.ambiguous] == [
        11,
        12,
    ]


def test_training_excerpt_and_example_lengths_are_configurable(spark):
    # Each word is a unique character, so every additional training word updates more weights.
    texts = [
        " ".join(chr(0x4E00 + 500 * language + word) for word in range(500))
        for language in range(2)
    ]
    docs = documents(
        spark, [(doc_id, text, f"l{doc_id}") for doc_id, text in enumerate(texts)]
    )

    def count_nonzero_weights(**limits):
        return np.count_nonzero(train_language_model(docs, **limits).weights)

    full_text_count = count_nonzero_weights(excerpt_chars=1000, example_words=[500])
    assert (
        count_nonzero_weights(excerpt_chars=10)
        < count_nonzero_weights()
        < count_nonzero_weights(example_words=[500])
        < full_text_count
    )


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decode_corrects_any_single_classifier_error(languages):
    codewords = make_codewords(languages)
    num_bits = codewords.shape[1]
    model = LanguageModel(
        [], codewords, np.zeros((num_bits, 1)), np.full(codewords.shape, 1 / num_bits)
    )
    for flip_mask in 1 - 2 * np.eye(num_bits):
        assert model.decode(3.0 * codewords * flip_mask)[0].tolist() == list(
            range(languages)
        )
    predictions, scores = model.decode(np.zeros((1, num_bits)))
    assert (predictions[0], scores[0]) == (0, pytest.approx(1 / languages))


@pytest.mark.parametrize(
    ("label", "score"), [("en", 1.0), (None, 0.0)], ids=["one language", "no language"]
)
def test_handles_edge_case_documents(spark, label, score):
    rows_without_letters = [*EDGE_CASE_DOCUMENTS[:3], (1, "123 _ ?! 😀 ½")]
    docs = documents(
        spark,
        [(*row, label) for row in [*rows_without_letters, *EDGE_CASE_DOCUMENTS[3:]]],
    )
    model = train_language_model(docs)
    expected = [
        (doc_id, "und", 0.0, False, False) for doc_id, _ in rows_without_letters
    ]
    expected += [
        (doc_id, label or "und", score, False, True)
        for doc_id, _ in EDGE_CASE_DOCUMENTS[3:]
    ]
    assert_rows_equal(identify_languages(docs, model), expected)
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_DOCUMENTS[3:])


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows_equal(identify_languages(empty_df, train_language_model(empty_df)), [])
