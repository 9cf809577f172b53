"""Language identification using error-correcting output codes.

Each language is assigned a codeword of +1/-1 values. For each codeword position, a logistic classifier over character
n-grams is trained to separate the positive languages from the negative ones (Dietterich and Bakiri, 1995). A text
is assigned the codeword that minimizes the loss over the margins, with each classifier weighted by its accuracy on
that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import hash_fraction, select_id_and_text
from millwright.llm.words import chain, get_parent_indices, slice_batches, split_words

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
EXCERPT_CHARS = 240
EXAMPLE_WORDS = (1, 3, 24)
MIN_SCORE = 0.6

LONGEST_NGRAM = 4
FEATURE_BITS = 17
# Margins scale with the square root of the n-gram count, capped here so long mixed-language texts stay ambiguous.
FULL_CONFIDENCE_COUNT = 2000

_EPOCHS = 3
_EXAMPLES_PER_STEP = 1024
_LEARNING_RATE = 0.4
_MAX_EXHAUSTIVE_LANGUAGES = 6
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, accepted boolean"
)


class _NgramFeatures:
    """Hashed character n-gram features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        padded_vocab = (
            b"".join(b" %b " % word for word in self.words.vocabulary)
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(padded_vocab.encode("utf-32-le"), "<u4")
        is_letter = np.char.isalpha(code_points.view("<U1"))
        letters = np.append(
            np.where(is_letter, code_points, ord(" ")), [ord(" ")] * LONGEST_NGRAM
        ).astype(np.uint64)
        # A valid n-gram lies within a run of letters, optionally including the space at either end.
        num_chars = len(code_points)
        hash_state = chain(letters[:num_chars], np.uint64(0))
        is_valid = is_letter
        hashes, valid_masks = [], []
        for length in range(1, LONGEST_NGRAM + 1):
            hashes.append(
                (
                    chain(hash_state, np.uint64(0)) >> np.uint64(64 - FEATURE_BITS)
                ).astype(np.int32)
            )
            valid_masks.append(is_valid)
            last_chars = letters[length - 1 : length - 1 + num_chars]
            next_chars = letters[length : length + num_chars]
            is_valid = (
                is_letter | (next_chars != ord(" "))
                if length == 1
                else is_valid & (last_chars != ord(" "))
            )
            hash_state = chain(hash_state, next_chars)
        valid_masks = np.stack(valid_masks, axis=1)
        self.ngrams = np.stack(hashes, axis=1)[valid_masks]
        word_starts = np.append(np.flatnonzero(code_points == ord(" "))[::2], num_chars)
        self.word_bounds = np.append(0, np.cumsum(valid_masks.sum(axis=1)))[word_starts]
        self.sizes = _sum_segments(
            np.diff(self.word_bounds)[self.words.codes], self.words.bounds
        )
        self.scales = np.sqrt(
            np.minimum(self.sizes, FULL_CONFIDENCE_COUNT)
        ) / np.maximum(self.sizes, 1)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's margin for each text. ``weights`` has one row per classifier."""
        word_margins = (
            _sum_segments(row[self.ngrams], self.word_bounds) for row in weights
        )
        text_margins = [
            _sum_segments(margins[self.words.codes], self.words.bounds)
            for margins in word_margins
        ]
        return np.stack(text_margins, axis=1) * self.scales[:, None]

    def gradients(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate ``errors``, the loss gradients with respect to the margins, to the weights."""
        text_indices = get_parent_indices(self.words.bounds)
        word_indices = get_parent_indices(self.word_bounds)
        word_errors = (
            np.bincount(self.words.codes, (error * self.scales)[text_indices])
            for error in errors.T
        )
        return np.stack(
            [
                np.bincount(self.ngrams, error[word_indices], 2**FEATURE_BITS)
                for error in word_errors
            ]
        )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have one row per language and one column per binary
    classifier. ``weights`` has one row per binary classifier.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and normalized likelihood of the nearest codeword for each row of margins."""
        losses = [
            np.logaddexp(0, -signs * margins) @ loss_weights
            for signs, loss_weights in zip(self.codewords, self.trust)
        ]
        distances = (
            np.stack(losses, axis=1)
            * len(self.weights)
            / _min_hamming_distance(self.codewords)
        )
        likelihoods = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return distances.argmin(axis=1), 1 / likelihoods.sum(axis=1)

    def judge(self, texts: pa.Array, min_score: float) -> dict[str, np.ndarray]:
        features = _NgramFeatures(texts)
        class_ids, score = self.decode(features.margins(self.weights))
        has_letters = features.sizes > 0
        language = np.where(
            has_letters, np.array(self.languages, object)[class_ids], UNDETERMINED
        )
        return {
            "lang_pred": language,
            "score": np.where(language == UNDETERMINED, 0.0, score),
            "ambiguous": has_letters & (score < min_score),
            "accepted": has_letters & (score >= min_score),
        }


def make_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; otherwise pick the best random code by minimum Hamming distance."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return np.where(splits >> np.arange(num_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(0)
    balanced_code = np.repeat(
        np.where(np.arange(num_languages) % 2, 1, -1)[:, None],
        math.ceil(10 * math.log2(num_languages)),
        axis=1,
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=_min_hamming_distance,
    )


def _min_hamming_distance(codewords: np.ndarray) -> int:
    distances = (codewords.shape[1] - codewords @ codewords.T) // 2
    return int(
        distances[np.triu_indices(len(codewords), 1)].min(initial=codewords.shape[1])
    )


def train_language_model(
    labelled_docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    example_words: Sequence[int] = EXAMPLE_WORDS,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_training_rows`` rows, sampled evenly across languages.

    Each row contributes an excerpt of ``excerpt_chars`` characters, which yields one example per word count in
    ``example_words``. Rows with no label or no letters are skipped. If none remain, the model always predicts ``und``.
    """
    texts, labels = _examples(
        _sample_excerpts(labelled_docs, max_training_rows, excerpt_chars), example_words
    )
    languages = sorted(set(labels)) or [UNDETERMINED]
    codewords = make_codewords(len(languages))
    language_to_id = {language: i for i, language in enumerate(languages)}
    class_ids = np.array([language_to_id[label] for label in labels], int)
    batch_slices = [
        slice(start, start + _EXAMPLES_PER_STEP)
        for start in range(0, len(texts), _EXAMPLES_PER_STEP)
    ]
    batches = [
        (
            _NgramFeatures(pa.array(texts[batch_slice], pa.string())),
            class_ids[batch_slice],
        )
        for batch_slice in batch_slices
    ]

    weights = np.zeros((codewords.shape[1], 2**FEATURE_BITS), np.float32)
    squared_gradient_sum = np.full_like(weights, 0.01)
    for features, targets in batches * _EPOCHS:
        signs = codewords[targets]
        gradients = features.gradients(
            -signs * np.exp(-np.logaddexp(0, signs * features.margins(weights)))
        )
        squared_gradient_sum += gradients**2
        weights -= _LEARNING_RATE * gradients / np.sqrt(squared_gradient_sum)

    correct_counts = np.ones(codewords.shape)
    for features, targets in batches:
        np.add.at(
            correct_counts, targets, codewords[targets] * features.margins(weights) > 0
        )
    return LanguageModel(
        languages,
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def _sample_excerpts(
    labelled_docs: DataFrame, max_rows: int, excerpt_chars: int
) -> list[tuple[str, str]]:
    """Return a stratified sample of (excerpt, language) pairs, each taken at a pseudorandom offset in its text.

    Rare languages are sampled at a higher rate and texts are deduplicated, so no language or text dominates the sample.
    """
    docs = labelled_docs.select(
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    )
    lang_counts = (
        docs.filter(F.isnotnull("lang"))
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_rows)
    )
    if not lang_counts:
        return []
    lang_count = F.try_element_at(
        F.map_from_arrays(*(F.lit(list(values)) for values in zip(*lang_counts))),
        F.col("lang"),
    )
    sample_rank = hash_fraction("text") * lang_count
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
        + 1
    )
    candidates = docs.filter(sample_rank < max_rows).select(
        sample_rank.alias("turn"), F.substring("text", start, excerpt_chars), "lang"
    )
    sampled_rows = (
        candidates.toDF("turn", "text", "lang")
        .distinct()
        .orderBy("turn", "text", "lang")
        .take(max_rows)
    )
    return [
        (row.text, row.lang)
        for row in sampled_rows
        if any(map(str.isalpha, row.text or ""))
    ]


def _examples(
    excerpts: Sequence[tuple[str, str]], lengths: Sequence[int]
) -> tuple[list[str], list[str]]:
    """Build shuffled examples from word spans of several lengths, so margins are also calibrated for short texts."""
    rng = np.random.default_rng(0)
    examples = []
    for text, language in excerpts:
        words = text.split()
        for length in lengths:
            start = rng.integers(max(1, len(words) - length))
            examples.append((" ".join(words[start : start + length]), language))
    rng.shuffle(examples)
    return [text for text, _ in examples], [language for _, language in examples]


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``accepted`` for each input row.

    Predictions use the full text and nothing else. Text that is null or has no letters is ``und`` with score 0.
    Other text is ambiguous if it scores below ``min_score`` and accepted otherwise. Exact ties go to the language
    that sorts first. Null and duplicate ids pass through. Other columns are ignored; empty input produces empty output.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | model.judge(batch["text"], min_score)
            )

    return select_id_and_text(docs).mapInArrow(
        predict_batches, f"doc_id long, {_PREDICTION_SCHEMA}"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with all their columns."""
    text_index = [name.lower() for name in docs.columns].index("text")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_index):
            yield batch.filter(
                pa.array(model.judge(batch[text_index], min_score)["accepted"])
            )

    return docs.mapInArrow(filter_batches, docs.schema)
