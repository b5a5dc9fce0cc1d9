"""Streaming jobs over the raw lines of uploaded VCF files.

Duplicate lines can arrive arbitrarily late, so deduplication uses no watermark and the state store
holds one small key per line. State is kept in RocksDB on the executors' disks, and each
micro-batch checkpoints only its changelog.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.text import floor_div
from locusflow.operators.keyed import last_wins
from locusflow.plans.uploads import UPLOAD_LINE_KEY
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize
from locusflow.sinks.tables import UpsertTable
from locusflow.sources.vcf import (
    IS_MALFORMED,
    malformed_lines,
    parse_sites,
    validate_lines,
)
from locusflow.streaming.base import StreamJob

_SITES_SCHEMA = (
    "upload_id bigint, line_no bigint, chrom string, pos bigint, ref string, alts array<string>, "
    "qual double, filters array<string>, n_samples int, sent_at timestamp"
)
_QUARANTINE_SCHEMA = (
    "upload_id bigint, line_no bigint, line_text string, verdict string"
)
_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, n_lines bigint, n_ok bigint, n_bad bigint"
)


class SiteIngest(StreamJob):
    """Deduplicates lines, appends valid ones to the sites table and quarantines malformed ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._sites = UpsertTable(spark, f"{path}/sites", _SITES_SCHEMA)
        self._quarantine = UpsertTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(UPLOAD_LINE_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(materialize(batch, "lines"))
        sites = derive(parse_sites(validated), n_samples="size(samples)")
        run_concurrently(
            partial(self._sites.upsert, sites, batch_id),
            partial(self._quarantine.upsert, malformed_lines(validated), batch_id),
        )

    def read(self) -> DataFrame:
        return self._sites.read()

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their validation result (``verdict``)."""
        return self._quarantine.read()


class HourlyUploadCounts(StreamJob):
    """Counts total, valid and malformed lines per UTC hour of ``sent_at``, including late data."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        # Hourly counts only increase, so the row with the highest n_lines is the latest.
        get_latest_counts = partial(last_wins, key=["hour_start"], order=["n_lines"])
        self._hours = UpsertTable(
            spark, f"{path}/hours", _HOURLY_COUNTS_SCHEMA, get_latest_counts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_expr = (
            f"timestamp_seconds({floor_div('unix_seconds(sent_at)', 3600)} * 3600)"
        )
        return summarize(
            validate_lines(stream)
            .drop("line_text", "fields")
            .dropDuplicates(UPLOAD_LINE_KEY),
            [f"{hour_expr} AS hour_start"],
            n_lines="count(*)",
            n_ok="count_if(verdict = 'ok')",
            n_bad=f"count_if({IS_MALFORMED})",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._hours.upsert(batch, batch_id):
            # Spark commits a batch's state only if all its rows are consumed, even on replay.
            batch.count()

    def read(self) -> DataFrame:
        return derive(self._hours.read(), bad_share="try_divide(n_bad, n_ok + n_bad)")
