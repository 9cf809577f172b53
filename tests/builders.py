"""Builders for small raw tables and files used in tests. All data is synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.schemas import DATE, DOUBLE, INT, LOGS, WORKORDERS, LogSpec
from millwright.sources.logs import (
    ASSIGNMENTS_TABLE,
    CORRECTIONS_TABLE,
    UPDATES_TABLE,
)

DEFAULT_RECEIVED_AT = datetime(2024, 5, 1, 12)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_reporting_df(spark: SparkSession, log: LogSpec, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the log's reporting schema; columns omitted from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(log.schema))
    )


def make_uploads(
    log_name: str, *contents: bytes | str, first_id: int = 1
) -> list[dict]:
    return [
        {"FILE_ID": n, "LOG_NAME": log_name, "CONTENT": c}
        for n, c in enumerate(contents, first_id)
    ]


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Number formats for cell styles 1 to 5 in ``make_workbook``: a built-in date format, then custom formats.
NUMBER_FORMATS = (14, r"dd\-mmm\-yyyy", '0.00 "days";[Red]0', "h:mm", "[$-409]mmmm")


class Cell(str):
    """Raw XML that follows the cell reference, for cells other than plain text."""


def make_workbook(
    *rows: Sequence[str | None],
    shared_strings: Sequence[str] = (),
    date1904: bool = False,
    truncate_sheet: bool = False,
) -> bytes:
    """Build an XLSX file with ``rows`` on its first tab, which is stored as ``sheet2.xml``."""

    def render_cell(row_no: int, column_index: int, value: str) -> str:
        text = f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{chr(ord("A") + column_index)}{row_no}" {value if isinstance(value, Cell) else text}'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    rows_xml = "".join(
        f'<row r="{n}">{"".join(render_cell(n, c, value) for c, value in enumerate(row) if value is not None)}</row>'
        for n, row in enumerate(rows, 1)
    )
    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    format_codes = {
        164 + n: escape(code, {'"': "&quot;"})
        for n, code in enumerate(NUMBER_FORMATS[1:])
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in format_codes.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}"/>' for n in (0, NUMBER_FORMATS[0], *format_codes)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{date1904:d}"/>'
        '<sheets><sheet name="Log" r:id="r1"/><sheet name="Other" r:id="r0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet_xml[:-20] if truncate_sheet else sheet_xml,
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts>'
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


# Low-cardinality values that produce duplicate keys and rank ties, plus deliberately malformed values for every column.
TYPICAL_STRINGS = {
    "MACHINE_ID": [
        "M1",
        "M1",
        "M1",
        "m1",
        "M2",
        "M3",
        "M4 ",
        "M5",
        "M6",
        "\U0001f3ed" * 10,
    ],
    "MACHINE_NAME": ["press_4g", "PRESS_4G ", "étuve-b", "Сверло"],
    "SHIFT": ["Morning", "evening", "NIGHT ", "night", "Unknown", "split"],
    "STATUS": [
        "Running",
        "running",
        "DOWN",
        "Error",
        "maintenance",
        "Completed",
        " completed",
        "Open",
    ],
    "LINE_ID": ["Final Pack", "final pack", "Pilot Cell", "FLOW 1", "Flow 2"],
    "WO_TYPE": ["Corrective", "emergency", "Preventive"],
    "PRIORITY": ["Urgent", "HIGH", "low"],
    "SEVERITY": ["Critical", "major", "MINOR", "Not Graded"],
    "DISPOSITION": ["Scrap", "scrap", "Rework", "Use as is"],
    "ERROR_CODE": ["E1", "e1", "E2", "E3", "E4"],
    "NOTES": ['said "stop", twice', "a\\b\r\nc\n", " padded ", "検査"],
}
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "\t\xa0",
    "none",
    " NaN ",
    "NaT",
    "N/A",
    "x" * 51,
]
EDGE_CASE_NUMBERS = [
    "-0",
    "-3",
    "2.5",
    "1e2",
    " 8 ",
    "7,5",
    "4d",
    "inf",
    "1e999",
    "2147483647",
    "-2147483648",
    "2147483648",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "9999-12-31",
    "2014-02-03",
    "2023-11-01",
    "2024-02-30",
    "13/01/2024",
    "0000-01-01",
    "1/5/24",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d 7:05:00",
    "%m/%d/%Y",
    "%Y/%m/%d",
    "%d-%b-%Y",
    "%B %d, %Y",
    "%m-%d-%Y",
]


def generate_dirty_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    """Generate logs, updates, assignments and corrections with many nulls, outliers, ties, duplicates and late rows."""
    rng = random.Random(seed)

    def make_timestamp() -> datetime:
        return datetime(2024, rng.choice([1, 4, 5]), rng.choice([1, 15, 30]))

    def make_raw_row(log: LogSpec) -> dict:
        row = {}
        for field in log.sheet:
            if field.type == DATE:
                day = date(2024, 3, 22) + timedelta(rng.randrange(44))
                typical = day.strftime(rng.choice(DATE_FORMATS))
                edge_cases = EDGE_CASE_DATES + EDGE_CASE_STRINGS
            elif field.type in (INT, DOUBLE):
                typical = str(rng.randrange(9) / (1 if field.type == INT else 4))
                edge_cases = EDGE_CASE_NUMBERS + EDGE_CASE_STRINGS
            elif field.name == log.id_column:
                typical = f"R{rng.randrange(size // 2)}"
                edge_cases = EDGE_CASE_STRINGS
            else:
                typical = rng.choice(TYPICAL_STRINGS.get(field.name, ["a", "A", "b_c"]))
                edge_cases = EDGE_CASE_STRINGS
            row[field.name] = rng.choice(edge_cases) if rng.random() < 0.15 else typical
        return row | {"RECEIVED_AT": make_timestamp()}

    def make_near_duplicate(row: dict) -> dict:
        column = rng.choice([name for name in row if name != "RECEIVED_AT"])
        new_value = (
            row[column].upper() if row[column] else rng.choice(EDGE_CASE_STRINGS)
        )
        return row | {column: new_value, "RECEIVED_AT": make_timestamp()}

    tables = {}
    for log in LOGS:
        rows = [make_raw_row(log) for _ in range(size)]
        tables[log.raw_name] = (
            rows
            + [rows[0]] * (size // 2)
            + [make_near_duplicate(row) for row in rows[: size // 3]]
        )
    updates = [
        make_raw_row(WORKORDERS)
        | {
            "UPDATE_ID": update_id,
            "CHANGED_AT": make_timestamp(),
            "WITHDRAWN": rng.random() < 0.2,
        }
        for update_id in rng.sample(range(size), size // 2)
    ]
    for update in updates[::3]:
        update["WO_ID"] = "R0"

    def make_assignment() -> dict:
        ids = {
            name: rng.choice(TYPICAL_STRINGS[name] * 4 + EDGE_CASE_STRINGS)
            for name in ("MACHINE_ID", "LINE_ID")
        }
        valid_from = date(2024, 3, 22) + timedelta(rng.randrange(44))
        validity_period = {
            "VALID_FROM": valid_from,
            "VALID_TO": valid_from + timedelta(rng.randrange(-2, 9)),
        }
        return ids | {
            name: day for name, day in validity_period.items() if rng.random() < 0.9
        }

    def make_correction(correction_id: int) -> dict:
        log = rng.choice(LOGS)
        row = rng.choice(tables[log.raw_name][:30])
        column = rng.choice(log.sheet_columns)
        cell_key = {
            "LOG_NAME": log.name,
            "ROW_ID": row[log.id_column],
            "COLUMN_NAME": column.lower(),
        }
        cell_key = {
            name: rng.choice([None, column]) if rng.random() < 0.03 else value
            for name, value in cell_key.items()
        }
        timestamps = {"CORRECTED_AT": make_timestamp(), "RECEIVED_AT": make_timestamp()}
        return (
            cell_key
            | timestamps
            | {"CORRECTION_ID": correction_id, "NEW_VALUE": make_raw_row(log)[column]}
        )

    assignments = [make_assignment() for _ in range(size // 3)]
    corrections = list(map(make_correction, range(size)))
    auxiliary_tables = {
        UPDATES_TABLE: updates,
        ASSIGNMENTS_TABLE: assignments,
        CORRECTIONS_TABLE: corrections,
    }
    return tables | {name: rows + rows[:20] for name, rows in auxiliary_tables.items()}
