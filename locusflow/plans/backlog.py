"""Incrementally annotate a backlog of call files across multiple runs."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from locusflow.operators.headers import check_builds
from locusflow.operators.keyed import filter_by_keys
from locusflow.operators.lookups import fill_missing_with_zero
from locusflow.operators.variant_table import SMALL_VARIANT_SCHEMA, build_variant_table
from locusflow.options import AnnotationOptions
from locusflow.plans.assembly import Assembly
from locusflow.plans.small_variants import SmallVariants
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize
from locusflow.sinks.lookup_store import LookupStore
from locusflow.sinks.tables import UnitTable
from locusflow.sources.inputs import Inputs

_LEDGER_SCHEMA = "file_id bigint, set_id bigint, status string, run_no int"
# Each batch scans the records, so a larger backlog increases the batch size, not the batch count.
_MIN_FILES_PER_COMMIT, _MAX_COMMITS = 1000, 4


class AnnotationBacklog:
    """A resumable annotation job that appends variants to the table at ``path``.

    A durable ledger records each file's status (``done`` or ``refused``) and run number. A run
    selects the files with no ledger entry and annotates their distinct alleles once. It then
    processes the files in batches, oldest first. Each batch is staged in its own folder and then
    committed, so an interruption loses at most one batch. Uncommitted folders are ignored on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        assembly: Assembly,
        store: LookupStore,
        options: AnnotationOptions = AnnotationOptions(),
    ):
        self._table = UnitTable(
            spark, path, "file_id", SMALL_VARIANT_SCHEMA, _LEDGER_SCHEMA
        )
        self._assembly = assembly
        self._store = store
        self._options = options

    def run(
        self,
        inputs: Inputs,
        files_per_commit: int | None = None,
        run_no: int | None = None,
    ) -> None:
        """Annotate and commit the pending small-variant files in ``inputs``.

        The batch size defaults to a quarter of the pending files, with a minimum of 1,000.
        ``run_no`` defaults to the highest run number in the ledger plus one.
        """
        if run_no is None:
            (run_no,) = (
                self._table.ledger().selectExpr("coalesce(max(run_no), 0) + 1").first()
            )
        for folder, files in self._staged_groups(
            inputs, self._open(inputs), files_per_commit
        ):
            status_expr = "if(ok, 'done', 'refused')"
            self._table.commit(
                folder, derive(files, status=status_expr, run_no=str(run_no))
            )

    def stage_next(self, inputs: Inputs, n_files: int) -> tuple[str, DataFrame] | None:
        """Annotate and stage the oldest pending files without committing them to the ledger.

        Returns the staging folder and the files with their ``check_builds`` results, or ``None``
        if no files are pending.
        """
        oldest_files = _get_oldest_files(self._open(inputs), n_files)
        return next(self._staged_groups(inputs, oldest_files, n_files), None)

    def _open(self, inputs: Inputs) -> DataFrame:
        files = check_builds(inputs["input_files"], "small_variants").drop(
            "header_lines"
        )
        return materialize(self._unsettled(files), "open")

    def _unsettled(self, files: DataFrame) -> DataFrame:
        return files.join(self._table.ledger(), "file_id", "left_anti")

    def _staged_groups(
        self, inputs: Inputs, files: DataFrame, batch_size: int | None
    ) -> Iterator[tuple[str, DataFrame]]:
        """Stage ``files`` in batches. Each batch must be committed before the next is requested."""
        if not (n_files := files.count()):
            return
        batch_size = batch_size or max(
            _MIN_FILES_PER_COMMIT, math.ceil(n_files / _MAX_COMMITS)
        )
        records = filter_by_keys(inputs["small_variant_records"], files, "file_id")
        variants = SmallVariants(
            inputs.replacing(small_variant_records=records),
            self._options,
            self._assembly,
            files,
        )
        annotations = variants.annotations(self._store)
        for _ in range(math.ceil(n_files / batch_size)):
            batch_files = _get_oldest_files(self._unsettled(files), batch_size)
            annotated_variants = build_variant_table(
                variants.calls_of(batch_files), annotations
            )
            yield self._table.stage(
                fill_missing_with_zero(annotated_variants)
            ), batch_files

    def read(self) -> DataFrame:
        """Read the annotated variants of all committed files."""
        return self._table.read()

    def progress(self) -> DataFrame:
        """Return the ledger with per-file ``n_rows`` and ``n_alleles`` counts from the output."""
        count_exprs = {
            "n_rows": "count(*)",
            "n_alleles": "count(DISTINCT line_no, allele_no)",
        }
        counts_by_file = summarize(self.read(), ["file_id"], **count_exprs)
        return (
            self._table.ledger()
            .join(counts_by_file, "file_id", "left")
            .fillna(0, list(count_exprs))
        )


def _get_oldest_files(files: DataFrame, n_files: int) -> DataFrame:
    return materialize(files.orderBy("received_at", "file_id").limit(n_files), "group")
