"""Queries that build, update and inspect a lookup store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusflow.operators import lookups
from locusflow.operators.catalogues import (
    parse_frequency_records,
    audit_frequency_import,
)
from locusflow.operators.genome import Genome
from locusflow.operators.headers import POPULATION_KINDS
from locusflow.plans.assembly import Assembly
from locusflow.plans.output import Output
from locusflow.plans.store import (
    CATALOGUE_KINDS,
    build_store,
    import_catalogues,
    upsert_versions,
    validate_store,
)
from locusflow.queries import REGION
from locusflow.runtime.scratch import new_scratch_path
from locusflow.sinks.lookup_store import LookupStore
from locusflow.sinks.reports import Reports
from locusflow.sinks.tsv import export_versions
from locusflow.sources.inputs import Inputs
from locusflow.sources.tsv import read_tsv

_LOCUS = ["release", "chrom", "start", "end"]
_FREQUENCY_COLUMNS = [*_LOCUS, "ref", "alt", "het", "hom", "hemi", "af"]


def _create_scratch_store(spark: SparkSession) -> LookupStore:
    return LookupStore(spark, new_scratch_path(spark, "store"))


def build_versioned_store(
    inputs: Inputs,
    kinds: Sequence[str] = CATALOGUE_KINDS,
    assembly: Assembly | None = None,
) -> LookupStore:
    """Build a scratch store of the given catalogues, with versions from the release notes."""
    store = _create_scratch_store(inputs.spark)
    build_store(
        inputs, store, Reports.in_scratch(inputs.spark), kinds, assembly=assembly
    )
    return store


def imported_store(
    inputs: Inputs, kinds: Sequence[str], assembly: Assembly | None = None
) -> LookupStore:
    """Import the given catalogues into a new scratch store without recording their versions."""
    store = _create_scratch_store(inputs.spark)
    import_catalogues(
        inputs, store, Reports.in_scratch(inputs.spark), kinds, assembly=assembly
    )
    return store


def tested_store(
    inputs: Inputs,
    kinds: Sequence[str],
    output: Output,
    assembly: Assembly | None = None,
) -> LookupStore:
    """Build a store with ``build_versioned_store`` and initialise the annotation output with it."""
    store = build_versioned_store(inputs, kinds, assembly)
    output.begin(inputs.spark, store)
    return store


def _load_catalogue_rows(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return imported_store(Inputs.from_parquet(spark, folder), kinds).read()


def build_lookup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build all six lookup tables for both releases, record their versions, and read them back."""
    return build_versioned_store(Inputs.from_parquet(spark, folder)).read()


def exac_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the ExAC counts and frequency for each normalised allele."""
    return _load_catalogue_rows(spark, folder, "exac").selectExpr(*_FREQUENCY_COLUMNS)


def thousand_genomes_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the 1000 Genomes counts and frequency for each normalised allele."""
    return _load_catalogue_rows(spark, folder, "thousand_genomes").selectExpr(
        *_FREQUENCY_COLUMNS
    )


def gnomad_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the gnomAD exome and genome tables, deriving heterozygous and hemizygous counts."""
    frequencies = _load_catalogue_rows(spark, folder, "gnomad_exomes", "gnomad_genomes")
    return frequencies.selectExpr("table_name", *_FREQUENCY_COLUMNS)


def clinvar_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import ClinVar alleles in their original representation, without normalisation."""
    return _load_catalogue_rows(spark, folder, "clinvar").selectExpr(
        *_LOCUS, "ref", "alt"
    )


def hgmd_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import HGMD disease loci, with one variation name per locus."""
    return _load_catalogue_rows(spark, folder, "hgmd").selectExpr(
        *_LOCUS, "variation_name"
    )


def catalogue_import_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each population file's alleles by import outcome: stored, superseded or too long."""
    inputs = Inputs.from_parquet(spark, folder)
    genome = Genome.from_lines(inputs["genome_lines"])
    return audit_frequency_import(
        parse_frequency_records(
            inputs["population_records"], inputs["input_files"], genome
        )
    )


def lookup_store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of a populated store by table, release and contig."""
    statistics = lookups.compute_store_statistics(
        _load_catalogue_rows(spark, folder, *CATALOGUE_KINDS)
    )
    return statistics.drop("min_start", "max_start")


def store_region_rebuild(
    spark: SparkSession, folder: str, region: str = REGION
) -> DataFrame:
    """Replace a full store's GRCh37 gnomAD exomes with one region and return store statistics."""
    inputs = Inputs.from_parquet(spark, folder)
    store = _create_scratch_store(spark)
    assembly = Assembly(inputs)
    import_catalogues(inputs, store, Reports.in_scratch(spark), assembly=assembly)
    grch37_inputs = inputs.of_release("GRCh37")
    import_catalogues(
        grch37_inputs,
        store,
        Reports.in_scratch(spark),
        ["gnomad_exomes"],
        region,
        assembly,
    )
    return lookups.compute_store_statistics(store.read()).drop("row_no")


def store_completeness(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check that every frequency table covers every main contig; raise on failure if ``strict``."""
    store = imported_store(Inputs.from_parquet(spark, folder), POPULATION_KINDS)
    if strict:
        validate_store(store, Reports.in_scratch(spark), strict=True)
    return lookups.check_store_completeness(store.extents())


def release_info_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the release notes into a new version table in two batches, earlier half first."""
    entries = Inputs.from_parquet(spark, folder)["release_entries"]
    (median_entry_no,) = entries.selectExpr(
        "coalesce(percentile_approx(entry_no, 0.5), 0)"
    ).first()
    store = _create_scratch_store(spark)
    for batch_filter in (
        f"entry_no <= {median_entry_no}",
        f"entry_no > {median_entry_no}",
    ):
        upsert_versions(entries.filter(batch_filter), store, Reports.in_scratch(spark))
    return store.versions()


def db_info_export(
    spark: SparkSession, folder: str, tool_version: str = "1.0.0"
) -> DataFrame:
    """Export each release's catalogue versions to the provenance TSV and read it back."""
    store = _create_scratch_store(spark)
    upsert_versions(
        Inputs.from_parquet(spark, folder)["release_entries"],
        store,
        Reports.in_scratch(spark),
    )
    path = f"{new_scratch_path(spark, 'db-info')}.tsv"
    export_versions(store.versions(), path, tool_version)
    columns = ["genomebuild", "db_name", "release"]
    return read_tsv(spark, [path], columns).selectExpr(
        *columns, "int(row_no) AS row_no"
    )
