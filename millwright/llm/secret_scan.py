"""Incremental secret scanning backed by a scan ledger, using only built-in Spark functions.

Every version of every path is content-addressed by its SHA-256 hash (``blob``). The ledger records which rule
versions were applied to each blob and the match offsets; it never stores the secrets. A run scans only the (blob, rule
version) pairs missing from the ledger, so copies, renames and reverts are skipped, and only changed rules are rerun.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright import files
from millwright.llm.frames import stored
from millwright.operators.joins import join_aggregate
from millwright.scratch import temporary_scratch

MASK = "[SECRET]"

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule using a Java regex with leftmost, non-overlapping matches. It must not match the empty string.

    ``group`` captures the secret and must end where the match ends. Secrets shorter than ``min_length`` are dropped.
    The reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, passwords in URLs, and JSON web tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
)
# Reported spans cover the whole assignment, including the name, whereas redaction masks only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=True) if rule.kind == "assign" else rule for rule in RULES
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob``, with the versions of the applied ``rules`` and ``findings``."""
    if files.has_data_files(spark, ledger_path):
        return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
    return spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
    )


def find_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger directory and return ``keys`` and ``secrets`` for every row of ``versions``.

    ``keys`` identify a version of ``text``, for example a path and a commit. ``secrets`` lists ``kind``, ``start`` and
    ``end`` (zero-based code point offsets, end exclusive), sorted by start and then by the order of ``rules``.

    Null or empty text has no secrets, and long text is not truncated. Keys may be null or duplicated: each
    input row produces one output row. Other columns are ignored. Empty input produces empty output.
    """
    scanned = _scan_incrementally(
        versions.select(
            F.struct(*keys).alias("version"), _text_or_empty().alias("text")
        ),
        ledger_path,
        rules,
    )
    return scanned.select("version.*", "secrets")


def redact_secrets(
    docs: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all rows and columns of ``docs``.

    Adjacent or overlapping secrets share one mask. Text without secrets, including null, is unchanged.
    """
    versions = docs.select(
        F.struct(*keys).alias("version"), _text_or_empty().alias("text")
    )
    leaks = (
        _scan_incrementally(versions, ledger_path, rules)
        .filter(F.size("secrets") > 0)
        .dropDuplicates(["version", "blob"])
    )
    keyed_docs = docs.select(
        F.struct(*keys).alias("version"),
        _content_hash(_text_or_empty()).alias("blob"),
        F.struct("*").alias("row"),
    )
    text = F.when(F.isnull("secrets"), F.col("row.text")).otherwise(
        _mask_secrets(F.col("row.text"), F.col("secrets"))
    )
    joined = keyed_docs.join(stored(leaks, "leaks"), ["version", "blob"], "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _scan_incrementally(
    versions: DataFrame, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    """Run pending scans, append them to the ledger and return each row's ``version``, ``blob`` and ``secrets``."""
    spark = versions.sparkSession
    hashed = versions.withColumn("blob", _content_hash(F.col("text")))
    version_blobs = stored(hashed.drop("text"), "addresses")
    active_rules = F.lit([rule.version for rule in rules]).cast("array<string>")

    with temporary_scratch(spark):
        # Pick one representative version per blob, so duplicate texts are neither shuffled to one task nor scanned.
        blobs = version_blobs.groupBy("blob").agg(
            F.min(F.xxhash64("version")).alias("holder")
        )
        pending_rules = F.coalesce(F.array_except(active_rules, "rules"), active_rules)
        pending = blobs.join(
            _read_applied_rules(spark, ledger_path), "blob", "left"
        ).select("blob", "holder", pending_rules.alias("rules"))
        pending = stored(pending.filter(F.size("rules") > 0), "pending")
        if not pending.isEmpty():
            texts = hashed.withColumn("holder", F.xxhash64("version")).join(
                pending, ["blob", "holder"]
            )
            scans = pending.drop("holder").join(
                _apply_rules(texts, rules), "blob", "left"
            )
            # Each ledger row is self-contained, so partial or retried writes are safe.
            scans.write.mode("append").parquet(ledger_path)

    def label_span(span: Column) -> Column:
        kind = F.element_at(
            F.lit([rule.kind for rule in rules]).cast("array<string>"), span["rank"]
        )
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    findings = read_ledger(spark, ledger_path).select("blob", F.inline("findings"))
    active_findings = findings.withColumn(
        "rank", F.array_position(active_rules, F.col("rule")).cast("int")
    ).filter("rank > 0")
    spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
    secrets_by_blob = active_findings.groupBy("blob").agg(
        F.transform(spans, label_span).alias("secrets")
    )
    return join_aggregate(version_blobs, secrets_by_blob, "blob").withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )


def _read_applied_rules(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return the ``rules`` already applied to each blob. A blob has one entry per rule set change, not per copy."""
    merged = F.array_distinct(F.flatten(F.collect_list("rules")))
    return read_ledger(spark, ledger_path).groupBy("blob").agg(merged.alias("rules"))


def _apply_rules(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rule versions in each blob's ``rules`` column and return ``findings`` for blobs that have any."""
    matches = (
        texts.select("blob", F.inline(F.concat(*map(_find_rule_matches, rules))))
        .repartition("blob", "rule")
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("blob", "rule").orderBy("number"))
    spans = (
        matches.withColumn("end", end)
        .filter("long_enough")
        .withColumn("start", F.col("end") - F.col("length"))
    )
    return spans.groupBy("blob").agg(
        F.collect_list(F.struct("rule", "start", "end")).alias("findings")
    )


def _find_rule_matches(rule: Rule) -> Column:
    """Find the rule's matches in ``text``. Spark exposes no offsets, so each end is relative to the previous match."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("long_enough"),
        )

    should_extract = F.array_contains("rules", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(should_extract, F.transform(parts, build_match)).otherwise(F.array())


def _mask_secrets(text: Column, secrets: Column) -> Column:
    """Mask secrets. With starts and ends sorted separately, keep any gap between the n-th end and the next start."""
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets["end"]), F.lit(0).cast("long")).alias(
            "start"
        ),
        F.array_append(secrets["start"], F.octet_length(text).cast("long")).alias(
            "end"
        ),
    )
    unmasked = F.filter(
        gaps,
        lambda gap, index: (gap["end"] > gap["start"])
        | index.isin(F.lit(0), F.size(secrets)),
    )
    return F.array_join(_pieces(text, unmasked), MASK)


def _pieces(text: Column, spans: Column) -> Column:
    """Extract each span's substring. UTF-32 allows random access; with UTF-8 Spark would scan from the start."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    encoded_once = F.array(F.encode(text, "UTF-32"))
    return F.flatten(
        F.transform(
            encoded_once,
            lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
        )
    )
