"""Tests for column expressions, using explicit cases and pure Python reference results."""

import random
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from millwright.functions import indicators
from millwright.functions.dates import DATE_FORMATS, parse_date
from millwright.functions.numbers import parse_double, parse_int
from millwright.functions.text import (
    WHITE_SPACE,
    header_to_name,
    sentinel_to_null,
    standard_label,
    normalize_column_name,
)


def apply_to_texts(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    table = df.select("text", column_func(F.col("text")).alias("result")).toArrow()
    return dict(zip(table["text"].to_pylist(), table["result"].to_pylist()))


def test_parse_date_accepts_supported_formats(spark):
    texts = [
        "2024-3-9",
        "2024-03-09 14:05:00",
        "3/9/2024",
        "2024/3/9",
        "9-mAR-2024",
        "MARCH 9, 2024",
    ]
    texts += [
        "Mar 09, 2024",
        "03-9-2024",
        "\t2024-03-09\xa0",
        "2024-3-9 0:0:0",
        "2024-03-09\n",
    ]
    assert set(apply_to_texts(spark, parse_date, texts).values()) == {date(2024, 3, 9)}


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        " ",
        "junk",
        "2024-02-30",
        "2/30/2024",
        "13/01/2024",
        "1/5/24",
        "2024-01",
        "2024",
        "0000-01-01",
    ]
    texts += [
        "2024-3-9 24:00:00",
        "2024-3-9 1:60:00",
        "2024-3-9 1:00",
        "2024-03-09T10:00:00",
        "+2024-03-09",
    ]
    texts += [
        "12024-03-09",
        "9-March-2024",
        "Sept 9, 2024",
        "Mayo 9, 2024",
        "3/9-2024",
        "Mar  9, 2024",
        "２０２４-03-09",
    ]
    assert set(apply_to_texts(spark, parse_date, texts).values()) == {None}


def test_parse_date_round_trips_leap_year_in_all_formats(spark):
    days = [date.fromordinal(date(2024, 1, 1).toordinal() + n) for n in range(366)]
    formats = ["%Y-%m-%d", "%Y-%m-%d 23:59:59", "%m/%d/%Y", "%Y/%m/%d"]
    formats += ["%d-%b-%Y", "%B %d, %Y", "%b %d, %Y", "%m-%d-%Y"]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    assert apply_to_texts(spark, parse_date, expected) == expected


def test_parse_date_is_independent_of_time_zone_and_gregorian_cutover(spark, configure):
    expected = {
        "1/1/0001": date.min,
        "12/31/9999": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    expected |= {"11/4/2018": date(2018, 11, 4), "12/30/2011": date(2011, 12, 30)}
    for time_zone in ("America/Sao_Paulo", "Pacific/Apia"):
        configure({"spark.sql.session.timeZone": time_zone})
        assert apply_to_texts(spark, parse_date, expected) == expected


def test_parse_date_accepts_custom_day_first_format(spark):
    formats = (*DATE_FORMATS, "{day}/{month}/{year}")
    parsed = apply_to_texts(
        spark, lambda text: parse_date(text, formats), ["13/01/2030", "01/02/2030"]
    )
    assert parsed == {"13/01/2030": date(2030, 1, 13), "01/02/2030": date(2030, 1, 2)}


def test_parse_double_accepts_only_finite_numbers(spark):
    expected = {
        "7": 7.0,
        "-.5": -0.5,
        "3.": 3.0,
        "+1e2": 100.0,
        "\xa08 ": 8.0,
        "1e-999": 0.0,
        "1.5E+300": 1.5e300,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "7,5",
        "4d",
        "4f",
        "$85",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
        "9" * 400,
    ]
    expected |= dict.fromkeys([*invalid, "0x10", "1_000", "1e", "٣", "1 2", "--1"])
    assert apply_to_texts(spark, parse_double, expected) == expected


def test_parse_int_accepts_only_whole_numbers_in_int32_range(spark):
    expected = {
        "7": 7,
        "3.0": 3,
        "1e2": 100,
        " -4 ": -4,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected |= {"000000000012": 12} | dict.fromkeys(
        [None, "2.5", "2147483648", "-2147483649", "1e30", "1e999", "x"]
    )
    assert apply_to_texts(spark, parse_int, expected) == expected


def test_standard_label_matches_python_title_case(spark):
    rng = random.Random(7)
    alphabet = "aAbZz  _-'|4\t\n\xa0éÉßǆǅİıŉяЯ検ª😀\0$\\"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(20_000)]
    texts += ["LED_driver_4g", "e-bike", "ΟΔΟΣ ΣΟΦΟΣ", "Flow 12", "a| b", "ab" * 50_000]
    assert apply_to_texts(spark, standard_label, texts) == {
        text: text.strip().title() for text in texts
    }


def test_standard_label_maps_nan_to_null_and_blank_to_empty_string(spark):
    expected = {" NAN ": None, None: None, WHITE_SPACE: "", "none": "None"}
    assert apply_to_texts(spark, standard_label, expected) == expected


def test_sentinel_to_null_replaces_only_sentinel_values(spark):
    expected = dict.fromkeys([None, "", WHITE_SPACE, " NaN ", "NaT", "none\n"])
    expected |= {text: text for text in (" ok ", "N/A", "null", "nano", "none none")}
    assert apply_to_texts(spark, sentinel_to_null, expected) == expected


def test_header_normalization_matches_in_spark_and_python(spark):
    expected = {
        " Machine ID\xa0": "MACHINE_ID",
        "Cost (usd):": "COST_USD",
        "a  b": "A__B",
        "line-id": "LINEID",
    }
    expected |= {"???": "", "Größe": "GRSSE", "a\tb": "AB", "A_1": "A_1"}
    assert apply_to_texts(spark, header_to_name, expected) == expected
    assert {header: normalize_column_name(header) for header in expected} == expected


def test_rate_rounding_matches_numpy(spark):
    produced = np.arange(4001)
    df = spark.range(4001).select(
        indicators.efficiency_pct(F.col("id"), F.lit(4000)).alias("pct")
    )
    assert [row.pct for row in df.collect()] == np.round(
        produced / 4000 * 100, 2
    ).tolist()


def test_rates_handle_division_by_zero_nulls_and_overflow(spark):
    df = spark.createDataFrame(
        [(32, 31), (0, 0), (5, None), (2**31 - 1, -(2**31))], "a int, b int"
    )
    rates_df = df.select(
        indicators.pass_rate_pct(df.a, df.b), indicators.efficiency_pct(df.a, df.b)
    )
    assert [tuple(row) for row in rates_df.collect()] == [
        (3.12, 103.23),
        (None, None),
        (None, None),
        (200.0, -100.0),
    ]


def test_overdue_flag_is_never_null(spark):
    today = date(2030, 1, 2)
    yesterday = date(2030, 1, 1)
    cases = [
        ("Open", yesterday),
        ("Open", today),
        (None, yesterday),
        ("Open", None),
        ("Completed", yesterday),
    ]
    df = spark.createDataFrame(cases, "status string, due date")
    flags_df = df.select(indicators.overdue_flag(df.status, df.due, today))
    assert [row[0] for row in flags_df.collect()] == [1, 0, 1, 0, 0]
