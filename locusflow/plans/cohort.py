"""Build the cohort table from each case's latest call set, with one row per case and allele.

A cohort row contains ``case_id``, ``set_id``, the allele, and the ``calls`` of all samples in the
case, each with its pedigree attributes. Family-level conditions can be evaluated on a single row.
"""

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.text import floor_div
from locusflow.operators.genotypes import CALL_TYPE, with_calls
from locusflow.operators.headers import check_builds
from locusflow.operators.keyed import (
    ALLELE_KEY,
    ALLELE_COLUMNS,
    ALLELE_SCHEMA,
    last_wins,
)
from locusflow.options import AnnotationOptions
from locusflow.plans.assembly import Assembly
from locusflow.plans.small_variants import SmallVariants
from locusflow.runtime.parallel import run_concurrently
from locusflow.sinks.tables import UnitTable
from locusflow.sources.inputs import Inputs

_CASE_SCHEMA = "case_id bigint, set_id bigint"
COHORT_SCHEMA = f"{_CASE_SCHEMA}, {ALLELE_SCHEMA}, calls array<{CALL_TYPE}>"

_UTC_DAY = f"date_from_unix_date(int({floor_div('unix_seconds(received_at)', 86_400)}))"
_UTC_QUARTER = f"trunc({_UTC_DAY}, 'quarter')"


def get_latest_case_files(files: DataFrame) -> DataFrame:
    """Return the accepted small-variant file with the highest ``set_id`` for each case."""
    accepted_files = check_builds(files, "small_variants").filter(
        "ok AND case_id IS NOT NULL"
    )
    return last_wins(
        accepted_files.drop("header_lines"), ["case_id"], ["set_id", "file_id"]
    )


def get_latest_case_variants(
    inputs: Inputs, options: AnnotationOptions = AnnotationOptions()
) -> SmallVariants:
    """Return the ``SmallVariants`` plan for the files selected by ``get_latest_case_files``."""
    return SmallVariants(
        inputs, options, only_files=get_latest_case_files(inputs["input_files"])
    )


def cohort_rows(variants: SmallVariants, only: DataFrame | None = None) -> DataFrame:
    """Build cohort rows from one file per case, keeping the last record of a duplicated allele.

    If ``only`` is given, filter to those alleles before shuffling rows or parsing calls.
    """
    alleles, samples_by_file = run_concurrently(
        lambda: variants.alleles, lambda: variants.people
    )
    if only is not None:
        alleles = alleles.join(only, ALLELE_KEY, "left_semi")
    dedup_key = [*ALLELE_KEY, "case_id", "set_id", "file_id"]
    raw_calls = alleles.selectExpr(
        *dedup_key, "line_no", "allele_no", "pos", "format_keys", "samples"
    )
    calls = with_calls(
        last_wins(raw_calls, dedup_key, ["line_no", "allele_no"]),
        samples_by_file,
        variants.options.par,
    )
    return calls.selectExpr("case_id", "set_id", *ALLELE_COLUMNS, "calls")


class CohortTable:
    """Persisted cohort rows. Resubmitting a case atomically replaces all of its previous rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        assembly: Assembly,
        options: AnnotationOptions = AnnotationOptions(),
    ):
        self._table = UnitTable(spark, path, "case_id", COHORT_SCHEMA, _CASE_SCHEMA)
        self._assembly = assembly
        self._options = options

    def load(self, inputs: Inputs) -> None:
        """Upsert a batch of call files. Sets that are not newer than the stored one are ignored."""
        stored_sets = self._table.ledger().withColumnRenamed("set_id", "stored_set")
        incoming_files = get_latest_case_files(inputs["input_files"]).join(
            stored_sets, "case_id", "left"
        )
        newer_files = incoming_files.filter(
            "stored_set IS NULL OR set_id > stored_set"
        ).drop("stored_set")
        variants = SmallVariants(inputs, self._options, self._assembly, newer_files)
        if not variants.files.isEmpty():
            self._table.replace(cohort_rows(variants), variants.files)

    def load_by_quarter(self, inputs: Inputs) -> None:
        """Backfill the table in batches, one per UTC quarter of ``received_at``."""
        call_files = inputs["input_files"].filter("kind = 'small_variants'")
        for (quarter,) in sorted(
            call_files.selectExpr(_UTC_QUARTER).distinct().collect()
        ):
            quarter_filter = f"{_UTC_QUARTER} = DATE '{quarter}'"
            self.load(inputs.of_files(f"kind != 'small_variants' OR {quarter_filter}"))

    def read(self) -> DataFrame:
        """Read the cohort rows for all cases."""
        return self._table.read()

    def compact(self) -> None:
        """Rewrite the table, dropping rows from superseded sets."""
        self._table.compact()
