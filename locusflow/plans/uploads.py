"""Reassemble uploaded lines into VCF files and parse VCF files into typed site records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusflow.operators.keyed import LINE_BUCKET, with_row_number
from locusflow.sinks.reports import Reports
from locusflow.sinks.tsv import write_documents
from locusflow.sources.lines import read_lines
from locusflow.sources.vcf import malformed_lines, parse_sites, validate_lines

UPLOAD_LINE_KEY = ["upload_id", "line_no"]


def write_uploads(upload_lines: DataFrame, path: str) -> None:
    """Write each upload as one VCF document, gzipped if ``path`` ends in ``.gz``.

    Resent lines are deduplicated, and null lines are written as empty lines.
    """
    lines = upload_lines.selectExpr(
        *UPLOAD_LINE_KEY, "coalesce(line_text, '') AS line_text"
    ).distinct()
    write_documents(lines, path, "upload_id", ["line_no"])


def scan_vcf(spark: SparkSession, paths: Sequence[str], reports: Reports) -> DataFrame:
    """Parse VCF files with ``parse_sites``, adding a 1-based ``record_no`` per ``document``.

    Malformed lines are quarantined with their document and validation result.
    """
    validated_lines = validate_lines(read_lines(spark, paths))
    reports.write("malformed_lines", malformed_lines(validated_lines))
    return with_row_number(
        parse_sites(validated_lines),
        "record_no",
        ["document"],
        LINE_BUCKET,
        ["line_no"],
    )
