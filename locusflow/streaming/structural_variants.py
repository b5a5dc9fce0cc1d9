"""Incremental merging of structural variants whose records may arrive out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame

from locusflow.operators.structural import describe
from locusflow.operators.structural.merge import merge_calls
from locusflow.options import SvOptions
from locusflow.plans.structural_variants import StructuralVariants
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.scratch import materialize
from locusflow.sinks.tables import UnitTable, UpsertTable
from locusflow.sources.inputs import Inputs
from locusflow.streaming.base import StreamJob, read_rows_for_batch_keys

_SET_SCHEMA = "set_id bigint"
_ORIGIN_SCHEMA = (
    f"file_id bigint, line_no bigint, allele_no int, is_mate boolean, {_SET_SCHEMA}"
)
_SPAN_SCHEMA = "start bigint, end bigint, sv_type string"
_CALLS_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, file_rank int, chrom string, {_SPAN_SCHEMA}, "
    "chromosome2 string, pos2 bigint, pe_orientation string"
)
_MERGED_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, chromosome string, {_SPAN_SCHEMA}, n_absorbed bigint"
)
_SURVIVOR_STRUCT = (
    "struct(file_id, line_no, allele_no, is_mate, chrom, start, `end`, sv_type)"
)


class SvMerge(StreamJob):
    """Maintains each set's surviving calls and the number of duplicates merged into each.

    A late-arriving call can replace a survivor, which unmerges that survivor's duplicates. All
    calls are therefore stored, and each set affected by a batch is re-merged and fully overwritten.
    """

    def __init__(self, inputs: Inputs, path: str, options: SvOptions = SvOptions()):
        super().__init__(path)
        # Sequential IDs would depend on records that have not arrived yet.
        self._options = replace(options, sequential_ids=False)
        self._files = StructuralVariants(inputs).checked_files
        self._calls = UpsertTable(
            inputs.spark, f"{path}/calls", _CALLS_SCHEMA, cluster_by="set_id"
        )
        self._merged = UnitTable(
            inputs.spark, f"{path}/merged", "set_id", _MERGED_SCHEMA, _SET_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._calls.upsert(self._described(batch), batch_id)
        batch_files = self._files.join(
            batch.select("file_id").distinct(), "file_id", "left_semi"
        )
        set_ids = materialize(batch_files.select("set_id").distinct(), "sets")
        self._merged.replace(
            self._survivors(read_rows_for_batch_keys(self._calls, set_ids, "set_id")),
            set_ids,
        )
        self._merged.fold_small_folders()

    def read(self) -> DataFrame:
        return self._merged.read()

    def _described(self, records: DataFrame) -> DataFrame:
        classified_df = describe.classify_records(records, self._files, self._options)
        svs = describe.filter_accepted_svs(describe.parse_sv_alleles(classified_df))
        return describe.add_mates(svs, self._options)

    def _survivors(self, calls: DataFrame) -> DataFrame:
        # Recompute IDs from each call's origin. Storing them would take more space than all other
        # columns combined.
        calls_with_ids = describe.assign_ids(calls, self._options)
        events = summarize(
            merge_calls(calls_with_ids, self._files, self._options),
            ["survivor_uuid", "set_id"],
            survivors=f"collect_list(if(kept, {_SURVIVOR_STRUCT}, NULL))",
            n_absorbed="count(*) - 1",
        )
        survivors = events.selectExpr("set_id", "inline(survivors)", "n_absorbed")
        return derive(survivors, chromosome="chrom")
