"""Streaming jobs over small-variant and population records. All other inputs are static."""

from pyspark.sql import DataFrame

from locusflow.functions.genotypes import CARRIER_COUNTS, COUNT_COLUMNS
from locusflow.operators import catalogues
from locusflow.operators.alleles import split_alleles
from locusflow.operators.genome import Genome
from locusflow.operators.genotypes import with_calls, with_genotype_counts
from locusflow.operators.keyed import (
    ALLELE_KEY,
    ALLELE_SCHEMA,
    distinct_alleles,
    last_wins,
)
from locusflow.operators.lookups import FREQUENCY_COLUMNS, with_catalogue_values
from locusflow.operators.normalize import normalize_alleles
from locusflow.plans.small_variants import SmallVariants
from locusflow.runtime.frames import conform_to_schema, summarize
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize
from locusflow.sinks.lookup_store import FREQUENCY_SCHEMA, LookupStore
from locusflow.sinks.tables import UpsertTable
from locusflow.sources.inputs import Inputs
from locusflow.streaming.base import StreamJob, read_rows_for_batch_keys

_FILE_ALLELE_KEY = [*ALLELE_KEY, "file_id"]
_TOTAL_COLUMNS = ["n_files", *CARRIER_COUNTS]

_ORIGIN_SCHEMA = "file_id bigint, line_no bigint, allele_no int"
_CALLED_SCHEMA = f"{_ORIGIN_SCHEMA}, {ALLELE_SCHEMA}"
_ANNOTATED_SCHEMA = ", ".join(
    [
        _CALLED_SCHEMA,
        *(f"{name} int" for name in COUNT_COLUMNS),
        "in_clinvar boolean",
        *(f"{name} double" for name in FREQUENCY_COLUMNS),
    ]
)
_LATEST_RECORDS_SCHEMA = ", ".join(
    [_CALLED_SCHEMA, *(f"{name} int" for name in CARRIER_COUNTS)]
)
_TOTALS_SCHEMA = ", ".join(
    [ALLELE_SCHEMA, *(f"{name} bigint" for name in _TOTAL_COLUMNS)]
)
_FREQUENCY_RECORDS_SCHEMA = f"{FREQUENCY_SCHEMA}, file_rank int, {_ORIGIN_SCHEMA}"


class _CallStream(StreamJob):
    """Base class for small-variant jobs that take files, samples and genome from ``static``."""

    def __init__(self, static: SmallVariants, path: str):
        super().__init__(path)
        self._static = static
        run_concurrently(lambda: static.people, lambda: static.assembly.genome)

    def _alleles(self, batch: DataFrame) -> DataFrame:
        alleles = split_alleles(
            batch, self._static.files, self._static.options.contig_pattern
        )
        return normalize_alleles(alleles, self._static.assembly.genome)

    def _counted(self, alleles: DataFrame) -> DataFrame:
        calls = with_calls(alleles, self._static.people, self._static.options.par)
        return with_genotype_counts(calls)


class AlleleAnnotation(_CallStream):
    """Appends each called allele, annotated with genotype counts and lookup store frequencies."""

    def __init__(self, static: SmallVariants, path: str, store: LookupStore):
        super().__init__(static, path)
        self._annotated = UpsertTable(
            static.inputs.spark, f"{path}/alleles", _ANNOTATED_SCHEMA
        )
        self._store = store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        alleles = self._alleles(batch)
        unique_alleles = distinct_alleles(alleles)
        lookup_df = self._store.read_near(unique_alleles)
        annotated_df = with_catalogue_values(
            self._counted(alleles), unique_alleles, lookup_df
        )
        self._annotated.upsert(annotated_df, batch_id)

    def read(self) -> DataFrame:
        return self._annotated.read()


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return last_wins(rows, _FILE_ALLELE_KEY, ["line_no", "allele_no"])


def _sum_by_allele(rows: DataFrame) -> DataFrame:
    return summarize(
        rows, ALLELE_KEY, **{name: f"sum({name})" for name in _TOTAL_COLUMNS}
    )


class CohortCounts(_CallStream):
    """Maintains the file count and total carrier counts for each allele.

    Each file contributes only its latest record for an allele, in line order. The job also stores
    those records, so that each batch applies only its deltas to the totals.
    """

    def __init__(self, static: SmallVariants, path: str):
        super().__init__(static, path)
        spark = static.inputs.spark
        self._leaders = UpsertTable(
            spark,
            f"{path}/leaders",
            _LATEST_RECORDS_SCHEMA,
            _get_latest_records,
            cluster_by="file_id",
        )
        self._totals = UpsertTable(
            spark, f"{path}/counts", _TOTALS_SCHEMA, _sum_by_allele
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = conform_to_schema(
            self._counted(self._alleles(batch)), _LATEST_RECORDS_SCHEMA
        )
        incoming_df = materialize(_get_latest_records(counts), "arrived")
        existing_df = read_rows_for_batch_keys(
            self._leaders, incoming_df, "file_id"
        ).selectExpr(
            *_FILE_ALLELE_KEY,
            f"struct(line_no, allele_no, {', '.join(CARRIER_COUNTS)}) AS old",
        )
        is_latest = "old IS NULL OR (line_no, allele_no) > (old.line_no, old.allele_no)"
        updates = incoming_df.join(existing_df, _FILE_ALLELE_KEY, "left").filter(
            is_latest
        )
        deltas = updates.selectExpr(
            *ALLELE_KEY,
            "if(old IS NULL, 1, 0) AS n_files",
            *(f"{name} - coalesce(old.{name}, 0) AS {name}" for name in CARRIER_COUNTS),
        )
        # Commit the totals first for idempotency: a replayed batch either skips them or
        # recomputes the same deltas from the unchanged latest records.
        self._totals.upsert(deltas, batch_id)
        self._leaders.upsert(incoming_df, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


class FrequencyUpsert(StreamJob):
    """Upserts ``population_records`` into the four frequency tables.

    Each row is stored with its position in input order, so a late-arriving record overwrites it
    only if it would have in a batch import.
    """

    def __init__(self, inputs: Inputs, path: str, genome: Genome):
        super().__init__(path)
        self._tables = UpsertTable(
            inputs.spark,
            f"{path}/frequencies",
            _FREQUENCY_RECORDS_SCHEMA,
            catalogues.latest_statements,
        )
        self._files = inputs["input_files"]
        self._genome = genome

    def process(self, batch: DataFrame, batch_id: int) -> None:
        frequencies = catalogues.parse_frequency_records(
            batch, self._files, self._genome
        )
        self._tables.upsert(
            frequencies.filter(f"NOT {catalogues.IS_ALLELE_TOO_LONG}"), batch_id
        )

    def read(self) -> DataFrame:
        return self._tables.read().drop(*catalogues.ALLELE_INPUT_ORDER)
