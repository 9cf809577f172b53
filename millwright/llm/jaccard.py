"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

N-grams are globally ordered by their 64-bit hashes and range-partitioned into fragments. Overlaps are counted per
fragment and summed per pair, as in Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics" (2017). Three filters prune the candidate pairs without introducing false negatives:

1. A prefilter scans the leading fragments. A document with more corpus-unique n-grams there than the threshold
   allows cannot match. This prunes most of a corpus while shuffling only a small fraction of its n-grams.
2. Documents with identical n-gram sets are deduplicated, and the prefilter runs again on the distinct sets.
3. Two sets can match only if they share one of the rarest few n-grams of each, early enough in both: the prefix
   and position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import DOCUMENT_KEY, document_key, select_id_and_text, stored
from millwright.llm.groups import find_connected_components
from millwright.llm.words import (
    sizes_to_offsets,
    run_start_mask,
    slice_batches,
    split_words,
    hash_windows,
)
from millwright.operators.joins import join_aggregate

NUM_FRAGMENTS = 16
# Extra fraction of the hash space that the prefilter scans, beyond the mismatch fraction the threshold allows.
PREFILTER_MARGIN = 0.1
SETS_PER_BLOCK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must be from 1 to 100."
            )

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_miss(self, size: Column) -> Column:
        """Return the maximum number of shingles in a set of this size that can be absent from a matching set."""
        return F.call_function("div", size * (100 - self.percent), F.lit(100))


class _SimilarityIndex(NamedTuple):
    """All documents, one representative per equivalence class, the candidate shingle sets, and their prefix index."""

    members: DataFrame
    classes: DataFrame
    sets: DataFrame
    prefixes: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width forms
    a single shingle; a null or blank text has no shingles and matches nothing. Long texts are not truncated. Rows
    with null or duplicate ids are compared normally, but ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, similarity).select(
        "doc.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Identical rows are also deduplicated."""
    representatives = stored(
        _cluster_documents(docs, similarity)
        .select(F.col("keeper").alias("doc"))
        .distinct(),
        "keepers",
    )
    keyed_rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(["doc"]).join(representatives, "doc").select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs (``class_id``, ``other_id``, ``jaccard``) and a ``doc_id`` to ``class_id`` mapping.

    A class contains all documents with the same shingle set and is identified by their smallest id. Unlike the
    group output, the number of pairs can be quadratic in the size of the largest group.
    """
    index = _build_index(docs, similarity)
    classes = index.classes.select(
        "digest", F.col("first.doc.doc_id").alias("class_id")
    )
    class_ids = (
        index.sets.select("set_id", "digest").join(classes, "digest").drop("digest")
    )
    set_pairs = _verify_pairs(
        _generate_candidate_pairs(index.prefixes, index.prefixes, "set_id", similarity),
        index.sets,
        similarity,
    )
    class_pairs = set_pairs.join(class_ids.toDF("one", "first"), "one").join(
        class_ids.toDF("other", "second"), "other"
    )
    pair_cols = F.least("first", "second").alias("class_id"), F.greatest(
        "first", "second"
    ).alias("other_id")
    members = index.members.join(classes, "digest", "left").select(
        "doc.doc_id", "class_id"
    )
    return class_pairs.select(*pair_cols, "jaccard"), members.withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster documents by comparing each set with its prefix leaders, then verifying only pairs not yet connected.

    A large group of near duplicates connects through one leader, so it needs one comparison per member, not per pair.
    """
    members, classes, sets, prefixes = _build_index(docs, similarity)
    leader = F.col("leader")
    position_filter = similarity.holds(
        F.least("left", leader["left"]), F.col("size"), leader["size"]
    )
    leader_pairs = _to_distinct_pairs(
        prefixes.filter(position_filter), F.col("set_id"), leader["set_id"]
    )
    initial_roots = find_connected_components(
        stored(_verify_pairs(leader_pairs, sets, similarity).drop("jaccard"), "links")
    )

    entries = _with_component_root(
        _with_component_root(prefixes, initial_roots, "set_id", "group"),
        initial_roots,
        "leader.set_id",
        "leading",
    )
    entries = stored(entries.drop("leader"), "placed")
    remaining_pairs = _generate_candidate_pairs(
        entries.filter(F.col("group") != F.col("leading")), entries, "group", similarity
    )
    roots = find_connected_components(
        stored(
            _verify_pairs(remaining_pairs, sets, similarity)
            .drop("jaccard")
            .union(initial_roots),
            "links",
        )
    )

    set_groups = _with_component_root(
        sets.select("digest", "set_id").join(classes, "digest"),
        roots,
        "set_id",
        "group",
    )
    group_min_docs = set_groups.groupBy("group").agg(F.min("first").alias("head"))
    classes_with_min_doc = classes.join(
        join_aggregate(set_groups.select("digest", "group"), group_min_docs, "group"),
        "digest",
        "left",
    )
    representatives = stored(
        classes_with_min_doc.select(
            "digest", F.coalesce("head.doc", "first.doc").alias("keeper")
        ),
        "groups",
    )
    clustered = members.join(representatives, "digest", "left")
    return clustered.select(
        "doc",
        F.col("size").alias("n_shingles"),
        F.coalesce("keeper", "doc").alias("keeper"),
    )


def _with_component_root(
    df: DataFrame, roots: DataFrame, node: str, name: str
) -> DataFrame:
    joined = df.withColumn("node", F.col(node)).join(roots, "node", "left")
    return joined.withColumn(name, F.coalesce("root", "node")).drop("node", "root")


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> _SimilarityIndex:
    texts = select_id_and_text(docs).select(document_key().alias("doc"), "text")
    prefilter_fragments = min(
        NUM_FRAGMENTS,
        math.ceil(NUM_FRAGMENTS * (1 - similarity.percent / 100 + PREFILTER_MARGIN)),
    )
    sketches = stored(
        _with_set_id(_shingle_texts(texts, similarity.words, prefilter_fragments)),
        "sketches",
    )

    candidates = sketches.join(
        _find_unmatchable_sets(sketches, prefilter_fragments, similarity),
        "set_id",
        "left_anti",
    ).filter(F.col("size") > 0)
    min_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("nameless"), "doc")).alias(
        "first"
    )
    classes = stored(candidates.groupBy("digest").agg(min_doc), "classes")

    full_sets = _shingle_texts(
        texts.join(classes.select("first.doc"), "doc", "left_semi"),
        similarity.words,
        NUM_FRAGMENTS,
    )
    full_sets = stored(
        _with_set_id(full_sets.drop("doc").dropDuplicates(["digest"])), "whole-sets"
    )
    sets = stored(
        full_sets.join(
            _find_unmatchable_sets(full_sets, prefilter_fragments, similarity),
            "set_id",
            "left_anti",
        ),
        "sets",
    )
    return _SimilarityIndex(
        sketches.select("doc", "size", "digest"),
        classes,
        sets,
        _build_prefix_index(sets, similarity),
    )


def _with_set_id(sets: DataFrame) -> DataFrame:
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _find_unmatchable_sets(
    sets: DataFrame, num_fragments: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of sets whose leading fragments alone have too many unshared shingles to meet the threshold."""
    postings = sets.select(
        "set_id",
        F.explode(F.flatten(F.slice("segments", 1, num_fragments))).alias("shingle"),
    )
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("set_id")
        .count()
        .join(sets.select("set_id", "size"), "set_id")
    )
    return unshared_counts.filter(
        F.col("count") > similarity.may_miss(F.col("size"))
    ).select("set_id")


def _shingle_texts(texts: DataFrame, width: int, num_fragments: int) -> DataFrame:
    """Compute each text's shingle set ``size``, ``digest`` (null if empty) and ``segments`` in the leading fragments."""
    fragment_ends = np.array(
        [
            -(2**63) + (i + 1) * (2**64 // NUM_FRAGMENTS) - 1
            for i in range(num_fragments)
        ]
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = list(_iter_shingle_sets(batch["text"], width))
            segment_ends = np.array(
                [np.searchsorted(shingles, fragment_ends, "right") for shingles in sets]
            )
            leading_shingles = np.concatenate(
                [shingles[:end] for shingles, end in zip(sets, segment_ends[:, -1])]
            )
            segments = pa.ListArray.from_arrays(
                sizes_to_offsets(np.diff(segment_ends, prepend=0)), leading_shingles
            )
            digests = [
                xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": pa.array(digests, pa.binary()),
                    "segments": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * num_fragments, segments
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        f"doc {DOCUMENT_KEY}, size long, digest binary, segments array<array<long>>",
    )


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = hash_windows(hashes, width).view(np.int64)
    for start, end in zip(words.bounds, words.bounds[1:]):
        if end - start < width:
            yield hash_windows(hashes[start:end], end - start)[:1].view(np.int64)
        else:
            shingles = np.sort(windows[start : end - width + 1])
            yield shingles[run_start_mask(shingles)]


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the shingles that occur in the rarest-first prefixes of two or more sets.

    ``left`` counts the set's shingles from that position onward. A shingle's ``leader`` is the set with the fewest
    rarer shingles, which makes it the closest to the content those sets have in common.
    """
    postings = sets.select(
        "set_id", "size", F.explode(F.flatten("segments")).alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"]
    sorted_sets = (
        join_aggregate(postings, shared_shingles, "shingle", "inner")
        .groupBy("set_id", "size")
        .agg(by_frequency.alias("shared"))
    )
    # Shingles unique to a set have the lowest frequency, so they occupy the start of the prefix.
    prefix_length = (
        similarity.may_miss(F.col("size")) + 1 - (F.col("size") - F.size("shared"))
    )
    prefix = F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
    shingles = F.posexplode(prefix).alias("at", "shingle")
    exploded = sorted_sets.select(
        "set_id", "size", F.size("shared").alias("left"), shingles
    )
    entries = stored(
        exploded.select(
            "shingle", "set_id", "size", (F.col("left") - F.col("at")).alias("left")
        ),
        "entries",
    )
    leader = F.min(
        F.struct(
            (F.col("size") - F.col("left")).alias("rarer"), "set_id", "size", "left"
        )
    )
    posting_stats = (
        entries.groupBy("shingle")
        .agg(leader.alias("leader"), F.count("*").alias("listed"))
        .filter("listed > 1")
    )
    return stored(
        join_aggregate(entries, posting_stats, "shingle", "inner"), "prefixes"
    )


def _generate_candidate_pairs(
    probes: DataFrame, entries: DataFrame, id_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return the probe-entry pairs that share a shingle, differ in ``id_col`` and pass the position filter.

    The join key is salted to split long posting lists into blocks.
    """
    num_blocks = F.ceil(F.col("listed") / SETS_PER_BLOCK)
    replicated_probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).alias("probe")
    salted_entries = entries.withColumn(
        "block", F.pmod(F.xxhash64("set_id"), num_blocks)
    ).alias("entry")
    position_filter = similarity.holds(
        F.least("probe.left", "entry.left"), F.col("probe.size"), F.col("entry.size")
    )
    joined = replicated_probes.join(salted_entries, ["shingle", "block"]).filter(
        F.col(f"probe.{id_col}") != F.col(f"entry.{id_col}")
    )
    return _to_distinct_pairs(
        joined.filter(position_filter), F.col("probe.set_id"), F.col("entry.set_id")
    )


def _to_distinct_pairs(df: DataFrame, left_id: Column, right_id: Column) -> DataFrame:
    pair_cols = F.least(left_id, right_id).alias("one"), F.greatest(
        left_id, right_id
    ).alias("other")
    return df.filter(left_id != right_id).select(*pair_cols).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
    left_segments = _explode_segments(sets).toDF("one", "size", "fragment", "segment")
    right_segments = _explode_segments(sets).toDF(
        "other", "other_size", "fragment", "other_segment"
    )
    fragment_overlap = F.size(F.array_intersect("segment", "other_segment"))
    by_pair = (
        pairs.join(left_segments, "one")
        .join(right_segments, ["other", "fragment"])
        .groupBy("one", "other", "size", "other_size")
    )
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    matches = by_pair.agg(F.sum(fragment_overlap).alias("overlap")).filter(
        similarity.holds(overlap, size, other_size)
    )
    return matches.select(
        "one", "other", (overlap / (size + other_size - overlap)).alias("jaccard")
    )


def _explode_segments(sets: DataFrame) -> DataFrame:
    """Partition the sets vertically, returning one row per set and non-empty fragment."""
    exploded = sets.select(
        "set_id", "size", F.posexplode("segments").alias("fragment", "segment")
    )
    return exploded.filter(F.size("segment") > 0)
