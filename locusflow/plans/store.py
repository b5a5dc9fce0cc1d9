"""Build the lookup store and validate it before use."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from locusflow.functions.contigs import NUCLEAR_CONTIGS
from locusflow.functions.text import is_in
from locusflow.operators import catalogues
from locusflow.operators.catalogues import TABLE_BY_KIND, IS_ALLELE_TOO_LONG
from locusflow.operators.genome import Genome
from locusflow.operators.headers import POPULATION_KINDS, filter_files_by_kind
from locusflow.operators.keyed import RECORD_KEY
from locusflow.operators.lookups import check_store_completeness
from locusflow.operators.regions import Region, filter_records_by_region
from locusflow.plans.assembly import Assembly
from locusflow.runtime.frames import conform_to_schema, union_all
from locusflow.runtime.parallel import run_concurrently, spread
from locusflow.sinks.lookup_store import STORE_SCHEMA, LookupStore
from locusflow.sinks.reports import Reports
from locusflow.sources.inputs import Inputs

CATALOGUE_KINDS = tuple(TABLE_BY_KIND)
ALLELE_KINDS = (*POPULATION_KINDS, "clinvar")

_TSV_PARSERS = {"clinvar": catalogues.clinvar_entries, "hgmd": catalogues.hgmd_entries}


class IncompleteStoreError(RuntimeError):
    """Raised when a frequency table has no rows for an expected contig."""


def _load_tsv_entries(inputs: Inputs, kind: str) -> DataFrame:
    return _TSV_PARSERS[kind](inputs[f"{kind}_rows"], inputs["input_files"])


def _build_store_rows(
    inputs: Inputs,
    kinds: Sequence[str],
    assembly: Assembly | None,
    region: Region | None = None,
) -> DataFrame:
    tables = []
    if set(kinds) & set(POPULATION_KINDS):
        records = spread(inputs["population_records"], *RECORD_KEY)
        if region is not None:
            records = filter_records_by_region(records, region)
        files = inputs["input_files"].filter(is_in("kind", kinds))
        genome = (
            assembly.genome if assembly else Genome.from_lines(inputs["genome_lines"])
        )
        frequency_records = catalogues.parse_frequency_records(records, files, genome)
        tables.append(catalogues.latest_statements(frequency_records))
    if "clinvar" in kinds:
        tables.append(
            catalogues.get_latest_clinvar_alleles(_load_tsv_entries(inputs, "clinvar"))
        )
    if "hgmd" in kinds:
        tables.append(
            catalogues.get_latest_hgmd_loci(_load_tsv_entries(inputs, "hgmd"))
        )
    return conform_to_schema(union_all(tables), STORE_SCHEMA)


def catalogue_rows(
    inputs: Inputs, kinds: Sequence[str], assembly: Assembly | None = None
) -> DataFrame:
    """Build the lookup store rows for the given catalogue kinds without writing them to a store."""
    return _build_store_rows(inputs, kinds, assembly).filter(
        f"NOT {IS_ALLELE_TOO_LONG}"
    )


def import_catalogues(
    inputs: Inputs,
    store: LookupStore,
    reports: Reports,
    kinds: Sequence[str] = CATALOGUE_KINDS,
    region: str | None = None,
    assembly: Assembly | None = None,
) -> None:
    """Overwrite each table and release that has input files of the given kinds.

    A ``region`` such as ``6:1,000-2,000`` filters the population catalogues. Files with an invalid
    header, incomplete rows and alleles over the length limit are reported. The tables are committed
    atomically after all have been written, so an interrupted import is safe to rerun.
    """
    parsed_region = None if region is None else Region.parse(region)
    files = inputs["input_files"].filter(is_in("kind", kinds))
    tsv_files = catalogues.check_tsv_headers(files)
    accepted_files = union_all(
        [filter_files_by_kind(files, *POPULATION_KINDS), tsv_files.filter("ok")]
    )

    validation_reports = {
        f"incomplete_{kind}_rows": _load_tsv_entries(inputs, kind)
        .filter("NOT complete")
        .drop("complete")
        for kind in _TSV_PARSERS
        if kind in kinds
    }
    if validation_reports:
        rejected_files = tsv_files.filter("NOT ok")
        validation_reports["refused_catalogue_files"] = rejected_files.selectExpr(
            "file_id", "file_path", "header"
        )
    store_rows, catalogue_releases, _ = run_concurrently(
        partial(_build_store_rows, inputs, kinds, assembly, parsed_region),
        accepted_files.selectExpr("kind", "release").distinct().collect,
        partial(reports.write_all, **validation_reports),
    )
    oversized_alleles = store.replace(
        store_rows,
        [(TABLE_BY_KIND[kind], release) for kind, release in catalogue_releases],
    )
    reports.write("too_long_alleles", oversized_alleles)


def upsert_versions(entries: DataFrame, store: LookupStore, reports: Reports) -> None:
    """Upsert ``name:version`` release notes, which take precedence over all stored notes."""
    notes = catalogues.parse_release_notes(entries)
    rejected_notes = notes.filter("NOT ok").selectExpr(*entries.columns)
    run_concurrently(
        partial(store.upsert_versions, notes.filter("ok")),
        partial(reports.write, "rejected_notes", rejected_notes),
    )


def build_store(
    inputs: Inputs,
    store: LookupStore,
    reports: Reports,
    kinds: Sequence[str] = CATALOGUE_KINDS,
    region: str | None = None,
    assembly: Assembly | None = None,
) -> None:
    """Run ``import_catalogues``, then upsert the release notes if it succeeds."""
    if kinds:
        import_catalogues(inputs, store, reports, kinds, region, assembly)
    upsert_versions(inputs["release_entries"], store, reports)


def validate_store(
    store: LookupStore,
    reports: Reports,
    contigs: Sequence[str] = NUCLEAR_CONTIGS,
    strict: bool = False,
) -> DataFrame:
    """Report and return the ``contigs`` missing from each frequency table.

    If ``strict``, raise ``IncompleteStoreError`` when any are missing. No data rows are scanned.
    """
    completeness = check_store_completeness(store.extents(), contigs).filter(
        is_in("release", store.releases)
    )
    gaps = reports.write(
        "store_gaps", completeness.filter("NOT ok").drop("n_rows", "ok")
    )
    if strict and (gap_labels := sorted(" ".join(gap) for gap in gaps.collect())):
        raise IncompleteStoreError(f"the store lacks {', '.join(gap_labels)}")
    return gaps
