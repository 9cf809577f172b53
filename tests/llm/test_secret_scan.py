"""Tests for secret scanning and the scan ledger. All credentials are fake."""

import hashlib
import random
import re

import pyarrow as pa

from millwright.llm import queries
from millwright.llm.__main__ import main
from millwright.llm.secret_scan import (
    BASE_RULES,
    MASK,
    Rule,
    find_secrets,
    read_ledger,
    redact_secrets,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    read_sample_rows,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    *"=: \"'\n😀é",
    "abc",
    "x.y-z_1",
    HEX,
    HEX[:12],
    "AKIA",
    ACCESS,
]
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text, whole_match=False):
    spans = [
        {
            "kind": kind,
            "start": match.start(0 if whole_match else group),
            "end": match.end(group),
        }
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))))
        for doc_id in range(3000)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *rows[:50],
        (None, HEX),
        (-1, "token: token: abcdefg"),
        (-2, f"é {HEX} " * 20_000),
    ]
    secrets_df = find_secrets(
        documents(spark, rows), str(tmp_path / "ledger"), rules=BASE_RULES
    )
    assert_rows_equal(
        secrets_df, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def test_secret_report_matches_reference_on_sample(spark, sample):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in reference_secret_spans(text, whole_match=True)
        )
        counts = [serialized_spans.count(rule[0]) for rule in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(queries.secret_report(spark, sample), expected)


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    rows = [(1, f'😀 Token = "{HEX}"'), (2, "password: short"), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    expected_with_hashes = [
        (*fields, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *fields, spans in expected
    ]
    assert_rows_equal(queries.secret_report(spark, str(tmp_path)), expected_with_hashes)


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    secret_text = f"key {ACCESS}"

    def run_scan(history, rules):
        versions_df = create_test_df(
            spark, history, path=pa.string(), commit=pa.int64(), text=pa.string()
        )
        secrets_df = find_secrets(versions_df, ledger_path, ["path", "commit"], rules)
        spans_df = secrets_df.selectExpr("path", "commit", "inline(secrets)")
        return spans_df, sorted(
            len(entry.rules) for entry in read_ledger(spark, ledger_path).collect()
        )

    history = [
        ("a.txt", 1, secret_text),
        ("a.txt", 2, "key removed"),
        ("copy.txt", 2, secret_text),
    ]
    assert run_scan(history, BASE_RULES)[1] == [3, 3]
    history += [("a.txt", 3, secret_text), ("new.txt", 3, "pin 1234")]
    spans_df, rule_counts = run_scan(history, BASE_RULES)
    assert rule_counts == [3, 3, 3]
    assert_rows_equal(
        spans_df,
        [
            (*version, "access", 4, 24)
            for version in (("a.txt", 1), ("copy.txt", 2), ("a.txt", 3))
        ],
    )

    for _ in range(2):
        spans_df, rule_counts = run_scan(
            history, [BASE_RULES[0], Rule("access", r"pin (\d+)", 1)]
        )
    assert rule_counts == [1, 1, 1, 3, 3, 3]
    assert_rows_equal(spans_df, [("new.txt", 3, "access", 4, 8)])


def test_redaction_masks_each_secret_once_and_preserves_other_content(spark, tmp_path):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS}': f'😀 token = "{MASK}" and {MASK}',
        f"{HEX}{ACCESS} touch": f"{MASK} touch",
        f"secret: x{HEX}y!": f"secret: {MASK}!",
        "postgres://app:madeup@db.example.org": f"postgres://app:{MASK}@db.example.org",
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\n": f"{MASK}\n",
        "Bearer eyJmadeup000.eyJmadeup000.madeup000": f"Bearer {MASK}",
    }
    rows = [
        *enumerate(cases),
        *enumerate(cases),
        (None, next(iter(cases))),
        (0, "clean"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = documents(spark, rows)
    redacted_df = redact_secrets(docs, str(tmp_path / "ledger"))
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, cases.get(text, text)) for doc_id, text in rows],
    )


def test_fully_redacts_text_with_many_secrets(spark, tmp_path):
    filler = "\n\N{ZERO WIDTH NO-BREAK SPACE}é😀 "
    texts = [
        (f"{filler}{secret}" * 60_000, f"{secret}{filler[1:]}{secret}")
        for secret in (HEX, MASK)
    ]
    redacted_df = redact_secrets(
        documents(spark, list(enumerate(texts[0]))), str(tmp_path / "ledger")
    )
    assert_rows_equal(redacted_df.select("doc_id", "text"), list(enumerate(texts[1])))


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, tmp_path):
    docs = documents(spark, [(1, f"{HEX} {ACCESS}")])
    ledger_path = str(tmp_path / "ledger")
    find_secrets(docs, ledger_path)
    read_ledger(spark, ledger_path).write.mode("append").parquet(ledger_path)
    assert_rows_equal(
        find_secrets(docs, ledger_path),
        [(1, reference_secret_spans(f"{HEX} {ACCESS}"))],
    )


def test_cli_persists_ledger_to_given_path(spark, tiny_sample, tmp_path):
    main(
        [
            "secret_report",
            tiny_sample,
            str(tmp_path / "report"),
            "--ledger",
            str(tmp_path / "ledger"),
        ]
    )
    texts = read_sample_rows(tiny_sample, "documents", "text")
    assert spark.read.parquet(str(tmp_path / "report")).count() == len(texts)
    assert read_ledger(spark, str(tmp_path / "ledger")).count() == len(set(texts))


def test_handles_empty_input(spark, tmp_path):
    assert_rows_equal(find_secrets(documents(spark, []), str(tmp_path / "ledger")), [])
