"""Report tables of the records that a job rejected or skipped."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import new_scratch_path, write_and_read

log = logging.getLogger("locusflow")


@dataclass
class Reports:
    """Writes one Parquet table per type of finding to a new folder.

    Attributes:
        counts: The row count of each report written so far.
    """

    folder: str
    counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Reports:
        """Create reports in a scratch folder that is deleted when the application ends."""
        return cls(new_scratch_path(spark, "reports"))

    def write(self, name: str, findings: DataFrame) -> DataFrame:
        """Write a report, log a warning if it is not empty, and return the written table."""
        path = f"{self.folder}/{name}"
        written_df = write_and_read(findings, path)
        self.counts[name] = written_df.count()
        if self.counts[name]:
            log.warning("%s: %d (see %s)", name, self.counts[name], path)
        return written_df

    def write_all(self, **findings: DataFrame) -> None:
        """Write several reports concurrently."""
        run_concurrently(
            *(partial(self.write, name, df) for name, df in findings.items())
        )
