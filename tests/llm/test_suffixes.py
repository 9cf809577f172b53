"""Tests for repeated passage removal against a brute-force index of all sliding windows."""

import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from millwright.llm import queries
from millwright.llm.suffixes import remove_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, read_sample_rows


def reference_span_removal(rows, width):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    word_matches = {
        row: list(re.finditer(r"[^ \t-\r]+", row[1] or "")) for row in distinct_rows
    }
    occurrences_by_window = defaultdict(list)
    for row in distinct_rows:
        words = [match[0] for match in word_matches[row]]
        for start in range(len(words) - width + 1):
            occurrences_by_window[tuple(words[start : start + width])].append(
                (row, start)
            )
    repeated_positions = defaultdict(set)
    removed_positions = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for occurrence_index, (row, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated_positions[row].update(range(start, start + width))
            removed_positions[row].update(
                range(start, start + width) if occurrence_index else []
            )
    for row in rows:
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(word_matches[row])), removed_positions[row].__contains__
            )
            if is_removed
        ]
        spans = [
            {
                "start": word_matches[row][run[0]].start(),
                "end": word_matches[row][run[-1]].end(),
            }
            for run in runs
        ]
        text = row[1]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        yield row[0], len(word_matches[row]), len(repeated_positions[row]), len(
            removed_positions[row]
        ), spans, text


@pytest.mark.parametrize(
    ("width", "suffixes_per_run"), [(50, 1000), (50, 3), (7, 5), (2, 1000)]
)
def test_removes_exactly_the_repeated_windows(
    spark, configure, width, suffixes_per_run
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = random.Random(width)
    shared_words = [*prose(rng, 3 * width), "é😀", *prose(rng, width, vocabulary=2)]

    def generate_words_with_overlap():
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(shared_words))
            yield from shared_words[start : start + width + rng.randrange(-3, 9)]
            yield from prose(rng, rng.randrange(3))

    rows = [
        (doc_id, rng.choice([" ", "\n", "  "]).join(generate_words_with_overlap()))
        for doc_id in rng.sample(range(500), 200)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        rows[0],
        (None, " ".join(shared_words)),
        (600, "again " * 300),
    ]
    rows.append((601, " ".join([*prose(rng, 30_000, 10**6), *shared_words[:width]])))
    result = remove_repeated_passages(documents(spark, rows), width, suffixes_per_run)
    assert_rows_equal(result, reference_span_removal(rows, width))


def test_repeated_passages_match_reference_on_sample(spark, tiny_sample):
    rows = read_sample_rows(tiny_sample, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.repeated_passages(spark, tiny_sample), reference_span_removal(rows, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)),
        reference_span_removal(rows, 50),
    )
