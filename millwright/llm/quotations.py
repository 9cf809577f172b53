"""Reconstruct conversation threads in reply order from quoted text.

Lines starting with ``>`` are quotes, with one nesting level per marker. Passages at every level are normalised,
hashed and joined to the message that first wrote them in the same conversation. A message's parent is the one it
quotes most at the shallowest matched level, falling back to the previous message. The reply tree is then traversed
depth first. No stage collects a whole conversation in one task, so conversations can be arbitrarily long.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.frames import stored
from millwright.llm.words import as_list, slice_batches
from millwright.operators.joins import join_aggregate

MESSAGES_PER_BLOCK = 4096
MESSAGES_PER_TRANSCRIPT = 256
TURN_FORMAT = "<|%s|>\n%s<|end|>"
UNKNOWN_ROLE = "unknown"

# Minimum alphanumeric characters for a quoted line or sentence to match a message. A full quote needs only one.
MIN_PASSAGE_CHARS = 8

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)*")
_ATTRIBUTION = re.compile(
    r".{0,200}\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*"
)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_PASSAGES_TYPE = pa.list_(
    pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("weight", pa.int64())])
)


def split_quotes(text: str) -> dict[int, list[str]]:
    """Group lines by quote level, stripping markers and "... wrote:" lines. Level 0 is unquoted text and code."""
    levels: dict[int, list[str]] = defaultdict(list)
    in_code, previous_level = False, 0
    for line in text.split("\n"):
        in_code ^= line.lstrip().startswith("```") and line.count("```") % 2 == 1
        markers = "" if in_code else _QUOTE_MARKS.match(line)[0]
        level = markers.count(">")
        content = line[len(markers) :]
        if level > previous_level:
            preceding_lines = levels[previous_level]
            while preceding_lines and not preceding_lines[-1].strip():
                preceding_lines.pop()
            if preceding_lines and _ATTRIBUTION.fullmatch(preceding_lines[-1]):
                preceding_lines.pop()
        levels[level].append(content)
        previous_level = level
    return levels


def _hash_passages(levels: dict[int, list[str]]) -> Iterator[tuple[int, int, int]]:
    """Yield (level, hash, weight) for each level's full text, lines and sentences. Sentences survive re-wrapping."""
    full_texts = {
        level: _normalize_passage(" ".join(lines)) for level, lines in levels.items()
    }
    for level, lines in levels.items():
        parts = map(_normalize_passage, [*lines, *_SENTENCE_END.split(" ".join(lines))])
        weights = {part: len(part) for part in parts if len(part) >= MIN_PASSAGE_CHARS}
        if full_text := full_texts[level]:
            weights[full_text] = 3 * len(full_text)
            # Among messages with identical text, prefer the one that also quoted the next level.
            if nested := full_texts.get(level + 1):
                weights[f"{full_text}>{nested}"] = 6 * len(full_text)
        yield from (
            (level, xxhash.xxh3_64_intdigest(part.encode()) >> 1, weight)
            for part, weight in weights.items()
        )


def _normalize_passage(passage: str) -> str:
    return _NOT_ALPHANUMERIC.sub("", passage).casefold()


def thread_messages(
    messages: DataFrame, messages_per_block: int = MESSAGES_PER_BLOCK
) -> DataFrame:
    """Return one row per distinct message (``conv_id``, ``turn``, ``role``, ``text``), with quotes stripped.

    Adds ``parent_turn`` (null for the root), ``quotes_parent``, and the zero-based ``depth`` in the reply tree and
    ``position`` in reply order: each message is followed by its replies, earliest first.

    Input rows are deduplicated. Ties on turn are ordered by role and text, and null turns sort last. Rows with a null
    ``conv_id`` form one conversation. Null text stays null, quote-only text becomes empty, and long text is not
    truncated. A quote that matches no earlier message is stripped without creating a link. Other columns are ignored,
    and empty input produces empty output.
    """
    parsed = _parse_messages(messages)
    with_previous = _with_previous_message(
        parsed.select("message", "conversation"), "conversation", messages_per_block
    )
    linked = with_previous.join(_quoted(parsed), "message", "left")
    parent = F.coalesce("quoted", "previous").alias("parent")
    tree = stored(
        linked.select("message", parent, F.isnotnull("quoted").alias("quotes_parent")),
        "replies",
    )
    parents = parsed.select(
        F.col("message").alias("parent"), F.col("turn").alias("parent_turn")
    )
    threaded = tree.join(parents, "parent", "left").join(
        _compute_depth_first_order(tree, messages_per_block), "message"
    )
    return parsed.join(threaded, "message").select(
        "conversation.conv_id",
        "turn",
        "role",
        "text",
        "parent_turn",
        "quotes_parent",
        "depth",
        "position",
    )


def build_transcripts(
    threaded: DataFrame, messages_per_transcript: int = MESSAGES_PER_TRANSCRIPT
) -> DataFrame:
    """Aggregate ``thread_messages`` output into reply-ordered ``messages`` and a chat ``text`` per conversation.

    Long conversations are split across rows numbered by ``part``. Null or empty messages are omitted from the text.
    """
    part = F.call_function(
        "div", F.col("position"), F.lit(messages_per_transcript)
    ).alias("part")
    message = F.struct(
        "position", "turn", "parent_turn", "quotes_parent", "depth", "role", "text"
    )
    parts = threaded.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )
    non_empty = F.filter("messages", lambda msg: F.length(msg["text"]) > 0)

    def format_turn(msg: Column) -> Column:
        return F.format_string(
            TURN_FORMAT, F.ifnull(msg["role"], F.lit(UNKNOWN_ROLE)), msg["text"]
        )

    return parts.withColumn(
        "text", F.array_join(F.transform(non_empty, format_turn), "\n")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, extract ``passages`` and assign a ``message`` ID that increases within a conversation."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = as_list(batch["text"])
            split = [split_quotes(text or "") for text in texts]
            unquoted = [
                "\n".join(levels[0]).strip() if max(levels) else text
                for text, levels in zip(texts, split)
            ]
            passages = pa.array(
                [list(_hash_passages(levels)) for levels in split], _PASSAGES_TYPE
            )
            metadata = batch.drop_columns("text")
            yield metadata.append_column(
                "text", pa.array(unquoted, pa.string())
            ).append_column("passages", passages)

    types = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    distinct = messages.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in types.items())
    ).distinct()
    keys = F.monotonically_increasing_id().alias("message"), F.struct("conv_id").alias(
        "conversation"
    )
    numbered = distinct.orderBy(*map(F.asc_nulls_last, types)).select(
        *keys, "turn", "role", "text"
    )
    base_schema = "message long, conversation struct<conv_id: long>, turn long, role string, text string"
    passages_field = "passages array<struct<level: int, hash: long, weight: long>>"
    return stored(
        numbered.mapInArrow(parse_batches, f"{base_schema}, {passages_field}"),
        "messages",
    )


def _quoted(parsed: DataFrame) -> DataFrame:
    """Pick each message's ``quoted`` earlier message by shallowest quote level, then highest weight, then recency."""
    passages = parsed.select("message", "conversation", F.inline("passages"))
    passages = passages.withColumn("passage", F.struct("conversation", "hash")).drop(
        "conversation", "hash"
    )
    originals = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("quoted"))
    )
    matches = join_aggregate(
        passages.filter("level > 0"), originals, "passage", "inner"
    ).filter("quoted < message")
    scores = matches.groupBy("message", "level", "quoted").agg(
        F.sum("weight").alias("weight")
    )
    return scores.groupBy("message").agg(
        F.max(F.struct(-F.col("level"), "weight", "quoted"))["quoted"].alias("quoted")
    )


def _with_previous_message(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Add the ``previous`` message per key. Windows are partitioned by block; one row per block links the blocks."""
    blocked = df.withColumn(
        "block", F.call_function("div", F.col("message"), F.lit(block_size))
    )
    block_ends = blocked.groupBy(key, "block").agg(F.max("message").alias("last"))
    previous_ends = block_ends.select(
        key,
        "block",
        F.lag("last").over(Window.partitionBy(key).orderBy("block")).alias("bridge"),
    )
    block_lag = F.lag("message").over(
        Window.partitionBy(key, "block").orderBy("message")
    )
    return blocked.join(previous_ends, [key, "block"]).select(
        *df.columns, F.coalesce(block_lag, "bridge").alias("previous")
    )


def _compute_depth_first_order(tree: DataFrame, block_size: int) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` as prefix sums over the tree's Euler tour.

    The tour enters message m at step 2m and exits at step 2m + 1. ``before`` points to each step's predecessor.
    """
    replies = tree.filter(F.isnotnull("parent")).select("message", "parent")
    siblings = _with_previous_message(replies, "parent", block_size).drop("parent")
    last_children = (
        replies.groupBy("parent").agg(F.max("message")).toDF("message", "youngest")
    )
    nodes = tree.join(siblings, "message", "left").join(
        last_children, "message", "left"
    )
    message, parent, previous, last_child = (
        2 * F.col(name) for name in ("message", "parent", "previous", "youngest")
    )
    entry_step = F.struct(message, F.coalesce(previous + 1, parent), F.lit(1), F.lit(1))
    exit_step = F.struct(
        message + 1, F.coalesce(last_child + 1, message), F.lit(0), F.lit(-1)
    )
    schema = "step long, before long, position long, depth long"
    tour = nodes.select(
        F.inline(
            F.array(
                *(step.cast(f"struct<{schema}>") for step in (entry_step, exit_step))
            )
        )
    )

    blocks = tour.groupBy(F.call_function("div", F.col("step"), F.lit(2 * block_size)))
    block_sums = stored(blocks.applyInArrow(_sum_within_block, schema), "tour")
    boundary_steps = stored(
        block_sums.join(
            block_sums.select(F.col("before").alias("step")), "step", "left_semi"
        ),
        "crossings",
    )
    while not boundary_steps.filter(F.isnotnull("before")).isEmpty():
        boundary_steps = stored(
            _jump_pointers(boundary_steps, boundary_steps), "crossings"
        )
    entry_sums = _jump_pointers(
        block_sums.filter(F.col("step") % 2 == 0), boundary_steps
    )
    zero_based_cols = ((F.col(name) - 1).alias(name) for name in ("position", "depth"))
    return entry_sums.select(F.shiftright("step", 1).alias("message"), *zero_based_cols)


def _sum_within_block(block: pa.Table) -> pa.Table:
    """Compute partial prefix sums by pointer jumping until every predecessor is null or outside the block."""
    ordered = block.sort_by("step")
    step = ordered["step"].to_numpy()
    predecessor = ordered["before"].fill_null(-1).to_numpy().copy()
    sums = np.stack([ordered[name].to_numpy() for name in ("position", "depth")])
    while (in_block := np.isin(predecessor, step)).any():
        target = np.searchsorted(step, predecessor[in_block])
        sums[:, in_block] += sums[:, target]
        predecessor[in_block] = predecessor[target]
    return pa.table(
        {
            "step": step,
            "before": pa.array(predecessor, mask=predecessor < 0),
            "position": sums[0],
            "depth": sums[1],
        }
    )


def _jump_pointers(steps: DataFrame, targets: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: each step adds its predecessor's sums and takes over its pointer."""
    joined = steps.filter(F.isnotnull("before")).join(
        targets.toDF("before", "further", "passed", "climbed"), "before"
    )
    advanced = joined.select(
        "step",
        "further",
        F.col("position") + F.col("passed"),
        F.col("depth") + F.col("climbed"),
    )
    return steps.filter(F.isnull("before")).union(advanced)
