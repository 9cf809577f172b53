"""Tests for benchmark contamination detection. The questions are synthetic."""

import random
import re

import pyarrow as pa

from millwright.llm import queries
from millwright.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    find_leaked_items,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    prose,
    read_sample_rows,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How far does {} walk before {} brings them back home?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 12, "miles", "Ann", "Tom", "Ann")
SHORT_BENCHMARK_ITEM = "which gas do green plants absorb"


def create_benchmark_df(spark, rows):
    return create_test_df(spark, rows, item_id=pa.int64(), text=pa.string())


def test_detects_copies_and_variants_with_consistent_substitutions(spark):
    filler = " ".join(prose(random.Random(1), 50_000))
    copies = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(" ", " |\n"),
        f"{filler} {BENCHMARK_ITEM}",
        f"So, {SHORT_BENCHMARK_ITEM}?",
    ]
    copies += ["one id", "1 2 3 4 5 6 7 8 9 10 11 12 13 14"]
    variants = [
        QUESTION_TEMPLATE.format("Maria", "3.5", "km", "Li", "Maria", "Li"),
        QUESTION_TEMPLATE.format("Ann", "seven", "miles", "Tom", "Ann", "Tom"),
        QUESTION_TEMPLATE.format("Bo", 1, "km", "Li", "Bo", "Li")
        + " "
        + QUESTION_TEMPLATE.format("Li", 2, "km", "Jo", "Li", "Jo"),
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format("Maria", 3, "km", "Li", "Omar", "Zoe"),
        QUESTION_TEMPLATE.format("Li", 3, "km", "Li", "Li", "Li"),
        "Kim walks 3 miles to the market and buys bread.",
        "21 22 23 24 25 26 27 28 29 30 31 32 33 34",
        "two id",
        filler,
    ]
    rows = [
        *enumerate(copies + variants + clean_texts),
        (0, BENCHMARK_ITEM),
        (0, "another text"),
        (None, BENCHMARK_ITEM),
        *EDGE_CASE_DOCUMENTS,
    ]
    edge_case_items = [(3, None), (4, ""), (5, copies[-2]), (6, copies[-1])]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, SHORT_BENCHMARK_ITEM),
            *edge_case_items,
        ],
    )
    expected = [
        (
            doc_id,
            is_contaminated,
            int(is_contaminated),
            float(is_contaminated),
            text in variants,
        )
        for doc_id, text in rows
        for is_contaminated in [text in copies + variants]
    ]
    docs_df = documents(spark, rows)
    assert_rows_equal(flag_contamination(docs_df, benchmark_df), expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_rows_equal(
        decontaminated_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in copies + variants],
    )


def test_detects_copies_and_variants_of_numeric_questions(spark):
    speed_template = (
        "A train goes {} {unit} in {} hours, then {} {unit} in {} hour. Find its speed."
    )
    percent_template = "What is {}% of {} {}?"
    price_template = "{} buys {} {unit} for ${} and {} buys {} {unit} for ${}. Who pays less per {unit}?"
    mean_template = "Find the mean of the numbers" + " {}" * 30
    questions = [
        (
            17,
            speed_template.format(120, 2, 80, 1, unit="km"),
            speed_template.format(90, 3, 45, 1, unit="miles"),
        ),
        (
            7,
            percent_template.format(15, 240, "dollars"),
            percent_template.format(20, 75, "euros"),
        ),
        (
            20,
            price_template.format("Tom", 3, 12, "Ann", 5, 18, unit="kg"),
            price_template.format("Li", 2, 9, "Omar", 7, 30, unit="lb"),
        ),
        (36, mean_template.format(*range(30)), mean_template.format(*range(50, 80))),
    ]
    clean_texts = [
        "It rose by 15% of 240 dollars.",
        "A train goes 120 km.",
        " ".join(map(str, range(100, 200))),
    ]
    rows = [(-1, text) for text in clean_texts]
    expected = []
    for item_id, (num_tokens, item, variant) in enumerate(questions):
        for text in (item, item.upper(), variant):
            for doc_text in (
                text,
                f"Sheet 4, task 2: {text} 10 points for the answer.",
            ):
                expected.append((len(rows), item_id, num_tokens, 1.0, text == variant))
                rows.append((len(rows), doc_text))
    docs_df = documents(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, enumerate(item for _, item, _ in questions)
    )
    assert_rows_equal(find_leaked_items(docs_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).select("text"),
        [(text,) for text in clean_texts],
    )


def test_detects_overlap_of_thirteen_numeric_tokens(spark):
    numbers = [str(7 * i) for i in range(36)]
    docs_df = documents(
        spark,
        [
            (num_tokens, " ".join(numbers[5 : 5 + num_tokens]))
            for num_tokens in (12, 13)
        ],
    )
    leaks_df = find_leaked_items(
        docs_df,
        create_benchmark_df(spark, [(7, "Find the sum of " + ", ".join(numbers))]),
    )
    assert_rows_equal(leaks_df, [(13, 7, 13, 13 / 40, False)])


def test_partial_overlap_requires_thirteen_tokens_and_spans_insertions(spark):
    words = prose(random.Random(2), 40)
    token_lists = [words[5:17], words[5:18], [*words[:20], "inserted", *words[20:]]]
    docs_df = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_lists)]
    )
    leaks_df = find_leaked_items(
        docs_df, create_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert_rows_equal(leaks_df, [(1, 7, 13, 13 / 40, False), (2, 7, 40, 1.0, False)])


def test_sample_contamination_matches_brute_force_search(spark, sample):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(text)
        for (text,) in read_sample_rows(sample, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_empty_tables(spark):
    assert_rows_equal(
        flag_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
        ),
        [],
    )
    assert_rows_equal(
        flag_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), create_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0.0, False)],
    )
