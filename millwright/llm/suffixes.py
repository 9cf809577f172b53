"""Deduplicate long repeated passages with a sparse suffix array.

A window is any sequence of ``min_words`` words. Its minimiser is the position whose seed (the n-gram starting there)
has the smallest hash (Roberts et al., 2004). Identical windows share a minimiser, so only suffixes starting at one
are indexed. The suffixes are sorted, adjacent ones are compared to extend their match to the right, and sufficiently
long matches are extended to the left until they span a window. There are no false negatives.

Words are split on ASCII whitespace and compared by hash, without normalisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import DOCUMENT_KEY, document_key, select_id_and_text, stored
from millwright.llm.words import (
    TokenizedTexts,
    to_binary_array,
    chain,
    get_parent_indices,
    get_remaining_lengths,
    run_start_mask,
    slice_batches,
    split_words,
    get_bytes_and_offsets,
    hash_windows,
)
from millwright.operators.joins import join_aggregate

MIN_WORDS = 50
SUFFIXES_PER_RUN = 1000
MAX_EXTENSION_WORDS = 30

_SYMBOL_DTYPE = np.dtype(">u4")
_MARKS_SCHEMA = (
    f"doc {DOCUMENT_KEY}, position int, repeated long, later long, window long"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowShape:
    """Window dimensions: a seed plus ``reach`` context words, split between its left and right sides."""

    window: int

    @property
    def reach(self) -> int:
        return min(MAX_EXTENSION_WORDS, self.window * 3 // 5)

    @property
    def seed(self) -> int:
        return self.window - self.reach


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_run: int = SUFFIXES_PER_RUN,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur earlier in the same text or in a lower ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``repeated_words`` (words in duplicated passages, including
    first occurrences), ``removed_words``, ``removed`` spans (code points, end exclusive) and the remaining ``text``.

    Null, empty and short texts are unchanged. Long texts are not truncated. Rows with the same ID and text
    count as one document and get the same result; null IDs sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words.")
    shape = _WindowShape(min_words)
    texts = select_id_and_text(docs).select(document_key().alias("doc"), "text")
    suffixes = _build_suffixes(
        texts, _find_shared_minimizers(texts, shape, suffixes_per_run), shape
    )
    suffix_array = suffixes.repartition("seed", "run").sortWithinPartitions(
        "seed", "run", "right"
    )
    marks = stored(
        suffix_array.mapInArrow(
            lambda batches: _mark_repeated_windows(batches, shape), _MARKS_SCHEMA
        ),
        "marks",
    )
    mark = F.struct("position", "repeated", "later")
    marks_by_doc = stored(
        _reconcile_marks(marks).groupBy("doc").agg(F.collect_list(mark).alias("marks")),
        "repeats",
    )
    schema = f"doc_id long, n_words long, repeated_words long, removed_words long, removed {_SPANS_TYPE}, text string"
    return texts.join(marks_by_doc, "doc", "left").mapInArrow(
        lambda batches: _remove_marked_spans(batches, shape), schema
    )


def _find_shared_minimizers(
    texts: DataFrame, shape: _WindowShape, suffixes_per_run: int
) -> DataFrame:
    """Return each document's minimisers whose seed occurs more than once, with its salt bucket count (``runs``)."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            seeds = hash_windows(words.hashes(), shape.seed)
            word_indices, window_masks = _compute_minimizers(seeds, words.bounds, shape)
            row_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
            position = (word_indices - words.bounds[row_indices]).astype(np.int32)
            doc = batch["doc"].take(row_indices)
            seed = seeds[word_indices].view(np.int64)
            yield pa.record_batch(
                {
                    "doc": doc,
                    "position": position,
                    "windows": window_masks,
                    "seed": seed,
                }
            )

    minimizers = stored(
        texts.mapInArrow(
            extract_minimizers,
            f"doc {DOCUMENT_KEY}, position int, windows long, seed long",
        ),
        "seeds",
    )
    counts = minimizers.groupBy("seed").count().filter(F.col("count") > 1)
    bucket_counts = counts.select(
        "seed", F.ceil(F.col("count") / suffixes_per_run).alias("runs")
    )
    entries = F.collect_list(F.struct("position", "windows", "seed", "runs")).alias(
        "minimisers"
    )
    return stored(
        join_aggregate(minimizers, bucket_counts, "seed", "inner")
        .groupBy("doc")
        .agg(entries),
        "minimisers",
    )


def _compute_minimizers(
    seeds: np.ndarray, offsets: np.ndarray, shape: _WindowShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return minimiser positions and bitmasks. Bit n is set for the minimiser of the window starting n words back."""
    index_mask = np.uint64(2**32 - 1)
    rolling_min = seeds & ~index_mask | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width <= shape.reach:
        step = min(width, shape.reach + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    starts = np.flatnonzero(get_remaining_lengths(offsets) >= shape.window)
    word_indices = (rolling_min[starts] & index_mask).astype(np.int64)
    group_starts = np.flatnonzero(run_start_mask(word_indices))
    return word_indices[group_starts], np.bitwise_or.reduceat(
        1 << (word_indices - starts), group_starts
    )


def _build_suffixes(
    texts: DataFrame, minimizers: DataFrame, shape: _WindowShape
) -> DataFrame:
    """Build one suffix per minimiser, with the ``right`` and reversed ``left`` context words its windows cover."""

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            row_indices, entries = _flatten_struct_lists(batch["minimisers"])
            symbols = np.pad(
                (words.hashes() >> np.uint64(32)).astype(_SYMBOL_DTYPE),
                (shape.reach, shape.window),
            )
            contexts = sliding_window_view(symbols, shape.reach)
            word_indices = words.bounds[row_indices] + entries["position"]
            steps = np.arange(shape.reach)
            # Zero out words that none of the suffix's windows cover, so they compress well in the shuffle.
            window_masks = entries["windows"][:, None]
            left = np.where(
                window_masks >> (steps + 1) > 0, contexts[word_indices, ::-1], 0
            )
            is_covered = window_masks & ((1 << (shape.reach - steps)) - 1) > 0
            right = np.where(is_covered, contexts[word_indices + shape.window], 0)
            offsets = np.arange(len(word_indices) + 1) * shape.reach
            sides = {"left": left, "right": right}
            packed = {
                name: to_binary_array(side.astype(_SYMBOL_DTYPE), offsets).cast(
                    pa.binary()
                )
                for name, side in sides.items()
            }
            yield pa.record_batch(
                {"doc": batch["doc"].take(row_indices)} | entries | packed
            )

    schema = f"doc {DOCUMENT_KEY}, position int, windows long, seed long, runs long, left binary, right binary"
    suffixes = texts.join(minimizers, "doc").mapInArrow(extract_context, schema)
    return suffixes.withColumn("run", F.pmod(F.xxhash64("doc", "position"), "runs"))


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into each element's parent row index and one array per field."""
    flat = lists.flatten()
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, {
        field.name: flat.field(field.name).to_numpy() for field in flat.type
    }


def _mark_repeated_windows(
    batches: Iterator[pa.RecordBatch], shape: _WindowShape
) -> Iterator[pa.RecordBatch]:
    """Mark the repeated windows in each batch of the suffix array, as bitmasks on their minimisers.

    A seed at a batch boundary, or salted across several runs, may also appear in other batches. For each of its
    windows, the batch's first occurrence is emitted with the ``window`` hash for ``_reconcile_marks`` to compare.
    """
    for batch in filter(len, batches):
        seed, window_masks, position = (
            batch[name].to_numpy() for name in ("seed", "windows", "position")
        )
        left, right = (
            get_bytes_and_offsets(batch[side])[0]
            .view(_SYMBOL_DTYPE)
            .reshape(len(seed), -1)
            for side in ("left", "right")
        )
        match_lengths = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(
            axis=1
        )
        lcp = np.where(run_start_mask(seed), -1, np.append(0, match_lengths))
        may_span_batches = (
            (batch["runs"].to_numpy() > 1) | (seed == seed[0]) | (seed == seed[-1])
        )
        ranks = _rank_by_corpus_order(batch["doc"], position)
        # Use a different initial hash for each side, or a window could collide with its mirror image.
        left_hashes = _hash_seed_extensions(seed, left)
        right_hashes = _hash_seed_extensions(~seed, right)

        repeated_masks, removal_masks = np.zeros((2, len(seed)), np.int64)
        for left_length in range(shape.reach + 1):
            rows = np.flatnonzero(window_masks >> left_length & 1)
            # Group adjacent suffixes into longest common prefix (LCP) intervals, then match on left context in each.
            interval = np.cumsum(lcp < shape.reach - left_length)
            match_keys = chain(
                left_hashes[left_length][rows], interval[rows].astype(np.uint64)
            )
            first, last = _find_first_and_last_occurrences(match_keys, ranks[rows])
            repeated_masks[rows[first != last]] |= 1 << left_length
            removal_masks[rows[ranks[rows] != first]] |= 1 << left_length
            rows = rows[(ranks[rows] == first) & may_span_batches[rows]]
            bit = np.full(len(rows), 1 << left_length)
            window_hashes = chain(
                left_hashes[left_length][rows],
                right_hashes[shape.reach - left_length][rows],
            ).view(np.int64)
            yield _build_marks_batch(batch, rows, bit, bit, pa.array(window_hashes))
        rows = np.flatnonzero(repeated_masks)
        yield _build_marks_batch(
            batch,
            rows,
            repeated_masks[rows],
            removal_masks[rows],
            pa.nulls(len(rows), pa.int64()),
        )


def _hash_seed_extensions(seed: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Return cumulative hashes of each seed extended by 0, 1, 2, ... context words on one side."""
    hashes = [seed.view(np.uint64)]
    for column in words.T.astype(np.uint64, order="C"):
        hashes.append(chain(hashes[-1], column))
    return hashes


def _rank_by_corpus_order(docs: pa.StructArray, position: np.ndarray) -> np.ndarray:
    """Compute dense ranks by document and position. The same position in duplicate rows gets the same rank."""
    doc_id = docs.field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
    keys = np.stack([position, docs.field("variant").to_numpy(), doc_id])
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        np.any([run_start_mask(key) for key in keys[:, order]], axis=0)
    )
    return ranks


def _find_first_and_last_occurrences(
    match_keys: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, group = np.unique(match_keys, return_inverse=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    last = np.zeros(len(distinct), np.int64)
    np.minimum.at(first, group, ranks)
    np.maximum.at(last, group, ranks)
    return first[group], last[group]


def _build_marks_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    repeated_masks: np.ndarray,
    removal_masks: np.ndarray,
    window_hashes: pa.Array,
) -> pa.RecordBatch:
    locations = {name: suffixes[name].take(rows) for name in ("doc", "position")}
    return pa.record_batch(
        locations
        | {"repeated": repeated_masks, "later": removal_masks, "window": window_hashes}
    )


def _reconcile_marks(marks: DataFrame) -> DataFrame:
    """Resolve batch-local first occurrences across batches and union them with the already resolved marks."""
    location = F.struct(F.isnull("doc.doc_id"), "doc", "position")
    unresolved = marks.filter(F.isnotnull("window")).withColumn("place", location)
    first_last = unresolved.groupBy("window").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    duplicates = join_aggregate(
        unresolved,
        first_last.filter(F.col("first") != F.col("last")).drop("last"),
        "window",
        "inner",
    )
    resolved = duplicates.withColumn(
        "later", F.when(F.col("place") == F.col("first"), 0).otherwise(F.col("later"))
    )
    return marks.filter(F.isnull("window")).unionByName(resolved.select(*marks.columns))


def _remove_marked_spans(
    batches: Iterator[pa.RecordBatch], shape: _WindowShape
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        data, text_offsets = get_bytes_and_offsets(batch["text"])
        row_indices, marks = _flatten_struct_lists(batch["marks"])
        word_indices = words.bounds[row_indices] + marks["position"]
        is_repeated, is_removed = (
            _compute_coverage_mask(words, word_indices, marks[name], shape)
            for name in ("repeated", "later")
        )
        word_rows = get_parent_indices(words.bounds)
        boundaries = np.flatnonzero(
            np.append(run_start_mask(np.where(is_removed, word_rows, -1)), True)
        )
        span_starts = boundaries[:-1][is_removed[boundaries[:-1]]]
        span_ends = boundaries[1:][is_removed[boundaries[:-1]]]

        keep_mask = np.ones(len(data), bool)
        char_offsets = np.append(0, np.cumsum(data & 0xC0 != 0x80, dtype=np.int32))
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(batch))]
        for row, start, stop in zip(
            word_rows[span_starts], words.starts[span_starts], words.ends[span_ends - 1]
        ):
            keep_mask[start:stop] = False
            text_start = char_offsets[text_offsets[row]]
            spans[row].append(
                (char_offsets[start] - text_start, char_offsets[stop] - text_start)
            )
        removed_bytes = np.bincount(
            word_rows[span_starts],
            words.ends[span_ends - 1] - words.starts[span_starts],
            len(batch),
        ).astype(np.int64)
        remaining_text = (
            to_binary_array(
                data[keep_mask], text_offsets - np.append(0, np.cumsum(removed_bytes))
            )
            .cast(pa.binary())
            .view(pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("doc_id"),
                "n_words": np.diff(words.bounds),
                "repeated_words": np.bincount(
                    word_rows[is_repeated], minlength=len(batch)
                ),
                "removed_words": np.bincount(
                    word_rows[is_removed], minlength=len(batch)
                ),
                "removed": pa.array(spans, span_type),
                "text": pc.if_else(batch["text"].is_valid(), remaining_text, None),
            }
        )


def _compute_coverage_mask(
    words: TokenizedTexts,
    word_indices: np.ndarray,
    masks: np.ndarray,
    shape: _WindowShape,
) -> np.ndarray:
    """Return a boolean mask of the words covered by any window flagged in ``masks``."""
    minimizer_indices, left_lengths = np.nonzero(
        masks[:, None] >> np.arange(shape.reach + 1) & 1
    )
    starts = word_indices[minimizer_indices] - left_lengths
    ends = np.zeros(len(words.codes), np.int64)
    ends[starts] = starts + shape.window
    return np.maximum.accumulate(ends) > np.arange(len(ends))
