"""Incremental secret scanning of versioned files that never scans the same content twice.

Each file version is a *blob*, identified by the SHA-256 of its text. A ledger records which rule
versions each blob has been scanned with, and their findings. A run scans only the missing (blob,
rule version) pairs, so new files cost only their own scan, and a changed rule costs one pass with
that rule alone. The ledger stores positions, never the secrets themselves. Everything runs in the
JVM.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from locusflow.llm.tasks import materialize_to_scratch
from locusflow.runtime.parallel import fits_broadcast
from locusflow.sinks.tables import UpsertTable


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not produce empty matches. If ``confirm`` is set, a match is reported only if
    it also contains that pattern.
    """

    kind: str
    pattern: str
    confirm: str = ""

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule's definition changes."""
        digest = hashlib.sha256(f"{self.pattern}\0{self.confirm}".encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]+[:=] *["']?[^ "']{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
)

_LEDGER_SCHEMA = (
    "blob binary, scanned array<string>, "
    "findings array<struct<version: string, start: bigint, end: bigint>>"
)


def _merge_entries_by_blob(entries: DataFrame) -> DataFrame:
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("scanned", "findings")
    )
    return entries.groupBy("blob").agg(*agg_exprs)


def _extract_matches(rule: Rule) -> Column:
    """Extract match and gap lengths if the rule is pending for a blob and matches it, else null."""
    pattern = lit(rule.pattern)
    return when(
        array_contains("scanned", rule.version) & rlike("text", pattern),
        struct(
            lit(rule.version).alias("version"),
            transform(split("text", pattern), lambda gap: length(gap)).alias("gaps"),
            transform(
                regexp_extract_all("text", pattern, 0),
                lambda match: struct(
                    length(match).alias("length"),
                    match.rlike(rule.confirm).alias("confirmed"),
                ),
            ).alias("matches"),
        ),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``findings`` for blobs that have any. Offsets are running sums, so cost is linear."""
    per_rule = blobs.select("blob", inline(array(*map(_extract_matches, rules))))
    matches = per_rule.select(
        "blob", "version", "gaps", posexplode("matches")
    ).selectExpr("blob", "version", "pos", "gaps[pos] AS gap", "col.*")
    running_window = Window.partitionBy("blob", "version").orderBy("pos")
    return (
        matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(running_window)
        )
        .filter("confirmed")
        .groupBy("blob")
        .agg(
            expr(
                "collect_list(struct(version, end - length AS start, end)) AS findings"
            )
        )
    )


class SecretLedger:
    """A ledger of scanned blobs, stored in a shared folder. Updates are atomic."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if len({rule.kind for rule in rules}) != len(rules) or not rules:
            raise ValueError("there must be rules, and their kinds must differ")
        self._rules = rules
        self._table = UpsertTable(spark, path, _LEDGER_SCHEMA, _merge_entries_by_blob)

    def pending(self, files: DataFrame) -> DataFrame:
        """Return each ``blob`` in ``files`` that needs a scan, with the rule versions ``due``."""
        active_versions = lit([rule.version for rule in self._rules])
        blobs = files.select(_blob_hash().alias("blob")).distinct()
        pending_versions = coalesce(
            array_except(active_versions, "scanned"), active_versions
        )
        joined = blobs.join(
            self._table.read().select("blob", "scanned"), "blob", "left"
        )
        return joined.select("blob", pending_versions.alias("due")).filter(
            "size(due) > 0"
        )

    def update(self, files: DataFrame) -> None:
        """Scan the pending (blob, rule version) pairs and upsert the results into the ledger."""
        pending = materialize_to_scratch(
            self.pending(files).toDF("blob", "scanned"), "pending"
        )
        if pending.isEmpty():
            return
        texts = files.select(_blob_hash().alias("blob"), _text_column().alias("text"))
        if fits_broadcast(pending):
            texts = texts.join(broadcast(pending), "blob", "left_semi")
        findings = _scan_blobs(
            texts.dropDuplicates(["blob"]).join(pending, "blob"), self._rules
        )
        self._table.upsert(
            pending.join(materialize_to_scratch(findings, "findings"), "blob", "left")
        )

    def scan(
        self, files: DataFrame, key: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Update the ledger and return the findings for each row of ``files``.

        Returns the ``key`` columns and ``findings``, an array of ``kind``, ``start`` and ``end``
        (0-based code point offsets, end exclusive), sorted by start and then by rule order.
        Findings from inactive rule versions stay in the ledger but are not returned.

        Every input row produces an output row, including duplicates and rows with null keys. Null
        text is treated as empty. Other columns are ignored, and empty input returns no rows.
        """
        self.update(files)
        active_versions = lit([rule.version for rule in self._rules])
        kinds = lit([rule.kind for rule in self._rules])
        ranked = transform(
            "findings",
            lambda finding: struct(
                finding.start.alias("start"),
                array_position(active_versions, finding.version)
                .cast("int")
                .alias("rank"),
                finding.end.alias("end"),
            ),
        )
        findings = transform(
            sort_array(F.filter(ranked, lambda finding: finding.rank > 0)),
            lambda finding: struct(
                element_at(kinds, finding.rank).alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            ),
        )
        # Materialize so Spark can split a skewed join when one blob appears at many paths.
        leaks = self._table.read().filter("size(findings) > 0")
        leaks = materialize_to_scratch(
            leaks.select("blob", findings.alias("findings")), "leaks"
        )
        keyed_blobs = files.select(
            struct(*key).alias("key"), _blob_hash().alias("blob")
        )
        joined = keyed_blobs.join(leaks, "blob", "left")
        return joined.select("key.*", coalesce("findings", array()).alias("findings"))


def _text_column() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _blob_hash() -> Column:
    return unhex(sha2(_text_column(), 256))
