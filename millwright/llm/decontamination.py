"""Detect benchmark items in documents, including copies with different numbers, names or units.

Documents and items are converted to templates, whose token windows are hashed and joined. The windows that align an
item at one document offset must also have consistent slot values: if the item names the same person twice, so must
the document.

A window that is mostly placeholders would match too many texts, so it is matched on its original values, and its
template is widened until it contains enough literal tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import DOCUMENT_KEY, document_key, select_id_and_text, stored
from millwright.llm.templates import Slot, Templates
from millwright.llm.words import (
    sizes_to_offsets,
    chain,
    get_parent_indices,
    get_remaining_lengths,
    slice_batches,
    hash_windows,
)

# A 2**27-bit (16 MB) Bloom filter drops most windows before the join. A larger benchmark only adds false positives.
BLOOM_FILTER_HASH_BITS = 27

_WINDOW_SCHEMA = "view int, hash long, head long, width int, position int, tokens int, slots array<byte>, values array<long>"


class _MaskingLevel(IntEnum):
    """Which tokens are hashed as placeholders: none, numbers and units, or names as well."""

    VERBATIM = 0
    QUANTITIES = 1
    NAMES = 2


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item to a document.

    Windows have ``window`` tokens; a shorter item forms a single window. A window with fewer than ``min_literals``
    literal (non-placeholder) tokens is matched verbatim, or as a template widened until it has that many or spans
    the whole item. An alignment is valid if at least a ``min_consistency`` fraction of its slots follow a single
    substitution. An item matches if valid alignments cover at least ``min_tokens`` of its tokens, or at least a
    ``min_coverage`` fraction of them.
    """

    window: int = 8
    min_literals: int = 5
    min_consistency: float = 0.8
    min_tokens: int = 13
    min_coverage: float = 0.8


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) matches with their ``matched_tokens``, ``coverage`` and ``reparameterised``."""
    leaks = _find_leaks(docs, benchmark, config)
    return leaks.select(
        "doc.doc_id", "item_id", "matched_tokens", "coverage", "reparameterised"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, maximum ``coverage`` and ``reparameterised`` per input row.

    Null and empty texts are never flagged, and long texts are not truncated. An exact copy of any item with at least
    one token is detected. An item with only placeholders, or with fewer than ``min_literals`` tokens, must match on
    its original values, since nothing else distinguishes it from unrelated text. IDs on either side may be null or
    duplicated: each row is evaluated on its own text, and duplicate items count once. Other columns are ignored.
    Empty ``docs`` produces an empty result, and an empty ``benchmark`` flags nothing.
    """
    leaks_by_doc = _find_leaks(docs, benchmark, config).groupBy("doc")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("changed"),
    )
    flagged = docs.select(document_key().alias("doc")).join(
        stored(summary, "leaks"), "doc", "left"
    )
    return flagged.select(
        "doc.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("coverage").alias("coverage"),
        F.coalesce("changed", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` does not flag, preserving all columns."""
    leaks = stored(_find_leaks(docs, benchmark, config).select("doc"), "leaks")
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return keyed_docs.join(leaks, "doc", "left_anti").select("row.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    item_windows = stored(_extract_windows(items, config, None), "benchmark")
    widths_by_level = dict(
        item_windows.groupBy("view").agg(F.collect_set("width")).collect()
    )
    doc_windows = _extract_windows(
        docs, config, (_build_bloom_filter(item_windows), widths_by_level)
    ).alias("seen")
    matches = doc_windows.join(
        item_windows.alias("known"), ["view", "hash", "width"]
    ).select(
        "seen.doc",
        F.col("known.doc").alias("item"),
        "known.tokens",
        (F.col("seen.position") - F.col("known.position")).alias("shift"),
        F.arrays_zip(
            F.sequence(
                "known.position", F.col("known.position") + F.col("width") - 1
            ).alias("position"),
            F.col("known.slots").alias("slot"),
            F.col("known.values").alias("was"),
            F.col("seen.values").alias("now"),
        ).alias("aligned"),
    )
    # The item's token count bounds both the windows collected per alignment and the positions collected per pair.
    aligned_tokens = F.array_distinct(F.flatten(F.collect_list("aligned")))
    alignments = matches.groupBy("doc", "item", "tokens", "shift").agg(
        aligned_tokens.alias("aligned")
    )
    alignments = alignments.withColumn(
        "slots", F.filter("aligned", lambda token: token["slot"] != Slot.NONE.value)
    )
    consistent = alignments.filter(
        F.size(_filter_consistent_slots(F.col("slots")))
        >= config.min_consistency * F.size("slots")
    )
    changed = F.exists("slots", lambda token: token["was"] != token["now"]).alias(
        "changed"
    )
    covered = consistent.select(
        "doc",
        "item",
        "tokens",
        changed,
        F.explode("aligned.position").alias("position"),
    )
    pairs = covered.groupBy("doc", "item", "tokens").agg(
        F.size(F.collect_set("position")).alias("matched_tokens"),
        F.max("changed").alias("reparameterised"),
    )
    pairs = pairs.withColumns(
        {
            "item_id": F.col("item.doc_id"),
            "coverage": F.col("matched_tokens") / F.col("tokens"),
        }
    )
    return pairs.filter(
        (F.col("matched_tokens") >= config.min_tokens)
        | (F.col("coverage") >= config.min_coverage)
    )


def _filter_consistent_slots(slots: Column) -> Column:
    """Drop conflicting slots. Each value must have a single replacement, and distinct names must stay distinct."""

    def has_conflict(left: Column, right: Column) -> Column:
        same_before = left["was"] == right["was"]
        same_after = left["now"] == right["now"]
        return (same_before & ~same_after) | (
            same_after & ~same_before & (left["slot"] == Slot.NAME.value)
        )

    return F.filter(
        slots, lambda left: ~F.exists(slots, lambda right: has_conflict(left, right))
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter indexed by the low bits of each benchmark window's ``hash`` and, if widened, ``head``."""
    bit_index = F.pmod("key", F.lit(2**BLOOM_FILTER_HASH_BITS))
    keys = item_windows.select(
        F.explode(F.array_compact(F.array("hash", "head"))).alias("key")
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        keys.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2**BLOOM_FILTER_HASH_BITS // 64, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    return bloom_filter[hashes >> 6 & len(bloom_filter) - 1] >> (hashes & 63) & 1 == 1


def _iter_item_windows(
    slots: np.ndarray, offsets: np.ndarray, level: _MaskingLevel, config: MatchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(width, start positions)`` for the benchmark items' windows at this masking level."""
    item_indices = get_parent_indices(offsets)
    base_widths = np.minimum(np.diff(offsets), config.window)[item_indices]
    starts = np.flatnonzero(get_remaining_lengths(offsets) >= base_widths)
    ends = starts + base_widths[starts]
    item_indices = item_indices[starts]
    cum_literals = sizes_to_offsets(slots == Slot.NONE)
    cum_names = sizes_to_offsets(slots == Slot.NAME)
    min_literals = config.min_literals
    if level == _MaskingLevel.VERBATIM:
        keep_mask = cum_literals[ends] - cum_literals[starts] < min_literals
    else:
        # Widen to the right, then to the left if the end of the item is reached first.
        ends = np.clip(
            np.searchsorted(cum_literals, cum_literals[starts] + min_literals),
            ends,
            offsets[item_indices + 1],
        )
        starts = np.clip(
            np.searchsorted(cum_literals, cum_literals[ends] - min_literals, "right")
            - 1,
            offsets[item_indices],
            starts,
        )
        is_selective = (cum_literals[ends] > cum_literals[starts]) & (
            ends - starts >= min_literals
        )
        # A window without a name is identical in both templates, so emit it only once.
        keep_mask = is_selective & (
            (cum_names[ends] > cum_names[starts]) == (level == _MaskingLevel.NAMES)
        )
    starts, widths = starts[keep_mask], (ends - starts)[keep_mask]
    for width in np.unique(widths):
        yield width, np.unique(starts[widths == width])


def _iter_document_windows(
    tokens: np.ndarray,
    remaining_lengths: np.ndarray,
    bloom_filter: np.ndarray,
    widths: list[int],
    base_width: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``widths`` with the start positions of the windows that pass the Bloom filter."""
    for width in sorted({min(width, base_width) for width in widths}):
        hashes = hash_windows(tokens, width)
        if width in widths:
            yield width, np.flatnonzero(
                _might_contain(bloom_filter, hashes) & (remaining_lengths >= width)
            )
    if max(widths) > base_width:
        # Extend the hash only at positions that may match the prefix of a widened window.
        starts = np.flatnonzero(_might_contain(bloom_filter, ~hashes))
        hashes = hashes[starts]
        for width in range(base_width + 1, max(widths) + 1):
            in_bounds = remaining_lengths[starts] >= width
            starts = starts[in_bounds]
            hashes = chain(hashes[in_bounds], tokens[starts + width - 1])
            if width in widths:
                yield width, starts[_might_contain(bloom_filter, hashes)]


def _extract_windows(
    texts: DataFrame,
    config: MatchConfig,
    prefilter: tuple[np.ndarray, dict[int, list[int]]] | None,
) -> DataFrame:
    """Extract benchmark item windows or, if ``prefilter`` is given, the document windows that pass it.

    ``prefilter`` holds the benchmark's Bloom filter and its window widths per masking level. A widened window's
    ``head`` is its prefix hash, bitwise inverted so that it does not let regular windows through the filter.
    """
    prefilter_broadcast = texts.sparkSession.sparkContext.broadcast(prefilter)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter, widths_by_level = prefilter_broadcast.value or (
            None,
            dict.fromkeys(_MaskingLevel),
        )
        for batch in slice_batches(batches):
            templates = Templates(batch["text"])
            remaining_lengths = get_remaining_lengths(templates.bounds)
            token_counts = np.diff(templates.bounds)
            for level in widths_by_level:
                slots, template = templates.view(level == _MaskingLevel.NAMES)
                tokens = (
                    templates.value if level == _MaskingLevel.VERBATIM else template
                )
                if bloom_filter is None:
                    windows = _iter_item_windows(slots, templates.bounds, level, config)
                else:
                    windows = _iter_document_windows(
                        tokens,
                        remaining_lengths,
                        bloom_filter,
                        widths_by_level[level],
                        config.window,
                    )
                for width, starts in windows:
                    if not len(starts):
                        continue
                    spans = starts[:, None] + np.arange(width)
                    prefix_hashes = ~reduce(
                        chain, tokens[spans.T[: config.window]]
                    ).view(np.int64)
                    row_indices = np.searchsorted(templates.bounds, starts, "right") - 1
                    offsets = sizes_to_offsets(np.full(len(spans), width))
                    yield pa.record_batch(
                        {
                            "doc": batch["doc"].take(row_indices),
                            "view": np.full(len(spans), level, np.int32),
                            "hash": reduce(chain, tokens[spans.T]).view(np.int64),
                            "head": (
                                prefix_hashes
                                if width > config.window
                                else pa.nulls(len(spans), pa.int64())
                            ),
                            "width": np.full(len(spans), width, np.int32),
                            "position": (starts - templates.bounds[row_indices]).astype(
                                np.int32
                            ),
                            "tokens": token_counts[row_indices].astype(np.int32),
                            "slots": pa.ListArray.from_arrays(
                                offsets, slots[spans].ravel()
                            ),
                            "values": pa.ListArray.from_arrays(
                                offsets, templates.value[spans].ravel().view(np.int64)
                            ),
                        }
                    )

    keyed_texts = select_id_and_text(texts).select(document_key().alias("doc"), "text")
    return keyed_texts.mapInArrow(
        generate_windows, f"doc {DOCUMENT_KEY}, {_WINDOW_SCHEMA}"
    )
