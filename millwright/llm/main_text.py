"""Main text extraction from web pages, using a minimum cut to separate content from boilerplate.

A logistic classifier scores each block of a page. A block's terminal capacity is the cost of assigning it the label
the classifier did not predict. Smoothness edges between consecutive blocks, and between blocks with the same parent
element, penalize differing labels. The maximum flow yields the minimum-cost labelling (Greig et al., 1989).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.frames import hash_fraction
from millwright.llm.html_blocks import Block, Element, BlockFeatures, parse_page
from millwright.llm.words import as_list, slice_batches

# Initial weights for the log-odds that a block is content. The markup weights stay frozen during training.
INITIAL_WEIGHTS = BlockFeatures(
    bias=-6.8,
    log_length=0.8,
    link_share=-8.5,
    ends_sentence=0.7,
    paragraph=0.8,
    heading=1.8,
    in_densest=5.4,
    stock_phrase=-3.0,
    in_article=4.8,
    beside_article=-4.0,
    surrounding=-16.0,
)
TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 20_000

# Penalties, in log-odds, for assigning different labels to consecutive blocks and to sibling blocks, respectively.
ADJACENCY_COST, PROXIMITY_COST = 0.3, 0.7

_MAX_TREE_DISTANCE = 8
_CAPACITY_PER_LOG_ODDS = 1000
_NUM_MARKUP_FEATURES = 3
_PULL_TO_START, _NEWTON_STEPS = 0.05, 10


def train_block_classifier(
    pages: DataFrame,
    training_pages: int = TRAINING_PAGES,
    max_training_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockFeatures:
    """Train the block classifier on this crawl's pages with semantic markup, so it can handle pages without it.

    Blocks inside an article are labelled content; those in a menu, footer or similar are boilerplate. Samples at most
    ``max_training_blocks`` such blocks from about ``training_pages`` pages. Returns the initial weights if there are none.
    """

    def extract_labelled_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            block_features = (
                features
                for html in as_list(batch["html"])
                for features in parse_page(html)[1]
            )
            labelled_features = [
                list(map(float, features))
                for features in block_features
                if features.in_article or features.surrounding
            ]
            yield pa.record_batch(
                {"evidence": pa.array(labelled_features, pa.list_(pa.float64()))}
            )

    page_html = pages.select(F.col("html").cast("string").alias("html"))
    sampled_pages = page_html.filter(
        hash_fraction("html") * pages.count() < training_pages
    ).distinct()
    labelled_blocks = sampled_pages.mapInArrow(
        extract_labelled_features, "evidence array<double>"
    )
    sampled_blocks = labelled_blocks.orderBy(hash_fraction("evidence")).limit(
        max_training_blocks
    )
    sample = (
        sampled_blocks.toArrow()["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(BlockFeatures._fields))
    )
    feature_matrix = sample[:, :-_NUM_MARKUP_FEATURES]
    is_content = 1 - BlockFeatures(*sample.T).surrounding

    prior_weights = np.array(INITIAL_WEIGHTS[:-_NUM_MARKUP_FEATURES])
    weights = prior_weights.copy()
    l2_penalty = _PULL_TO_START * max_training_blocks
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -feature_matrix @ weights))
        gradient = feature_matrix.T @ (probs - is_content) + l2_penalty * (
            weights - prior_weights
        )
        weights -= np.linalg.solve(
            feature_matrix.T * (probs * (1 - probs)) @ feature_matrix
            + l2_penalty * np.eye(len(prior_weights)),
            gradient,
        )
    return BlockFeatures(*weights.tolist(), *INITIAL_WEIGHTS[-_NUM_MARKUP_FEATURES:])


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = INITIAL_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (the newline-joined content blocks of ``html``) and ``n_chars`` per row.

    Null, empty and all-boilerplate pages produce an empty string. Long and malformed pages are parsed in full.
    If both labels have the same cost, a block is boilerplate. Null and duplicate ids and URLs pass through. Other
    columns are ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(html, weights) for html in as_list(batch["html"])
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    extracted = typed_pages.toDF("page_id", "url", "html").mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(
    html: str | None, weights: BlockFeatures = INITIAL_WEIGHTS
) -> str:
    blocks, features = parse_page(html)
    log_odds = np.array(features, float).reshape(-1, len(weights)) @ weights
    content_indices = find_min_cut_source_side(
        np.rint(log_odds * _CAPACITY_PER_LOG_ODDS).astype(int).tolist(),
        _iter_smoothness_edges(blocks),
    )
    return "\n".join(
        block.text for i, block in enumerate(blocks) if i in content_indices
    )


def find_min_cut_source_side(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of a minimum cut, using augmenting paths.

    A positive terminal capacity connects a node to the source and a negative one to the sink. Edges are undirected.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Once a node cannot reach the sink it never will, so later searches skip it.
    source_side: set[int] = set()
    for start in range(len(supply)):
        while supply[start] > 0 and start not in source_side:
            predecessors = {start: start}
            queue = deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and neighbour not in source_side
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                source_side.update(predecessors)
                continue
            path, node = [], queue[0]
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                supply[start], -supply[queue[0]], *(residual[u][v] for u, v in path)
            )
            supply[start] -= flow
            supply[queue[0]] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _iter_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_child: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance_decay = 1 - _tree_distance(
                blocks[i - 1].element, block.element
            ) / (_MAX_TREE_DISTANCE + 1)
            yield i - 1, i, round(
                ADJACENCY_COST * distance_decay * _CAPACITY_PER_LOG_ODDS
            )
        if block.element.parent in last_child:
            yield last_child[block.element.parent], i, round(
                PROXIMITY_COST * _CAPACITY_PER_LOG_ODDS
            )
        last_child[block.element.parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements in the DOM tree, capped at ``_MAX_TREE_DISTANCE``."""
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
