"""Small-variant annotation stages and the end-to-end job."""

from functools import partial

from pyspark.sql import DataFrame

from locusflow.operators.alleles import (
    sequence_alleles,
    skipped_contigs,
    split_alleles,
    aggregate_sites,
)
from locusflow.operators.effects import predict_effects
from locusflow.operators.genes import (
    build_gene_annotations,
    pair_genes,
    select_most_severe_per_gene,
)
from locusflow.operators.genotypes import with_calls
from locusflow.operators.headers import check_builds, get_build_warnings
from locusflow.operators.hgvs import with_hgvs_c, with_hgvs_p
from locusflow.operators.keyed import RECORD_KEY, distinct_alleles, filter_by_keys
from locusflow.operators.lookups import (
    lookup_catalogue_values,
    restore_null_frequencies,
    with_catalogue_membership,
)
from locusflow.operators.normalize import compute_shifts, shift_alleles
from locusflow.operators.pedigrees import get_family_members, collect_samples_by_file
from locusflow.operators.transcripts import find_nearest_transcripts
from locusflow.operators.variant_table import (
    build_allele_annotations,
    build_variant_table,
)
from locusflow.options import AnnotationOptions
from locusflow.plans.assembly import Assembly
from locusflow.plans.output import Output
from locusflow.runtime.parallel import run_concurrently, spread, stage
from locusflow.runtime.scratch import materialize
from locusflow.sinks.lookup_store import LookupStore
from locusflow.sinks.reports import Reports
from locusflow.sinks.tsv import export_small_variants
from locusflow.sources.inputs import Inputs


class SmallVariants:
    """The small-variant annotation pipeline. Each stage is built lazily on first access.

    Args:
        inputs: Input files, records and pedigrees.
        options: Annotation options.
        assembly: Reference assembly to share with other plans; built from ``inputs`` by default.
        only_files: A subset of ``check_builds`` rows to process instead of all small-variant files.
    """

    def __init__(
        self,
        inputs: Inputs,
        options: AnnotationOptions = AnnotationOptions(),
        assembly: Assembly | None = None,
        only_files: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.options = options
        self.assembly = assembly or Assembly(inputs)
        self._only_files = only_files

    @stage
    def checked_files(self) -> DataFrame:
        """Small-variant files with their ``check_builds`` results."""
        files = self._only_files
        if files is None:
            files = check_builds(self.inputs["input_files"], "small_variants")
        return materialize(files.drop("header_lines"), "files")

    @property
    def files(self) -> DataFrame:
        """Files accepted for annotation."""
        return self.checked_files.filter("ok")

    @stage
    def people(self) -> DataFrame:
        """Each accepted file's samples and pedigree attributes, from ``collect_samples_by_file``."""
        members = get_family_members(
            self.inputs["pedigree_rows"], self.inputs["input_files"]
        )
        return materialize(collect_samples_by_file(self.files, members), "people")

    @stage
    def split(self) -> DataFrame:
        """One row per ALT allele, before normalisation."""
        records = spread(self.inputs["small_variant_records"], *RECORD_KEY)
        return split_alleles(records, self.files, self.options.contig_pattern)

    @stage
    def sites(self) -> DataFrame:
        """The ``aggregate_sites`` result, materialized so only ``split`` rescans the records."""
        records = self.inputs["small_variant_records"]
        return materialize(
            aggregate_sites(records, self.files, self.options.contig_pattern), "sites"
        )

    @stage
    def shifts(self) -> DataFrame:
        """The normalisation offset for each distinct indel."""
        sites, genome = run_concurrently(
            lambda: self.sites, lambda: self.assembly.genome
        )
        return compute_shifts(sequence_alleles(sites), genome)

    @stage
    def alleles(self) -> DataFrame:
        """The ``split`` rows after normalisation."""
        return shift_alleles(self.split, self.shifts)

    @stage
    def calls(self) -> DataFrame:
        """Normalised alleles with parsed per-sample genotype calls."""
        alleles, samples_by_file = run_concurrently(
            lambda: self.alleles, lambda: self.people
        )
        return with_calls(alleles, samples_by_file, self.options.par)

    def calls_of(self, files: DataFrame) -> DataFrame:
        """Return the ``calls`` for a subset of ``checked_files``, parsing only their records."""
        records = filter_by_keys(self.inputs["small_variant_records"], files, "file_id")
        raw_alleles = split_alleles(
            spread(records, *RECORD_KEY),
            files.filter("ok"),
            self.options.contig_pattern,
        )
        shifts, samples_by_file = run_concurrently(
            lambda: self.shifts, lambda: self.people
        )
        return with_calls(
            shift_alleles(raw_alleles, shifts), samples_by_file, self.options.par
        )

    @stage
    def distinct(self) -> DataFrame:
        """Normalised alleles, deduplicated with ``distinct_alleles``."""
        return distinct_alleles(
            shift_alleles(sequence_alleles(self.sites), self.shifts)
        )

    def distinct_with_transcripts(self) -> list[DataFrame]:
        """Return the ``distinct`` alleles and the assembly's transcripts for effect prediction."""
        return run_concurrently(
            lambda: self.distinct, lambda: self.assembly.transcripts
        )

    @stage
    def genes(self) -> DataFrame:
        """The ``build_gene_annotations`` result for the distinct alleles."""
        alleles, transcripts = self.distinct_with_transcripts()
        effects = with_hgvs_p(
            with_hgvs_c(predict_effects(alleles, transcripts, self.options.flank))
        )
        nearest_transcripts = find_nearest_transcripts(
            alleles, transcripts, self.options.flank
        )
        return materialize(
            build_gene_annotations(
                pair_genes(select_most_severe_per_gene(effects), nearest_transcripts)
            ),
            "genes",
        )

    def annotations(self, store: LookupStore) -> DataFrame:
        """Run ``build_allele_annotations`` for the distinct alleles, using values from ``store``."""

        def load_catalogue_values() -> DataFrame:
            catalogue_values = lookup_catalogue_values(
                self.distinct, store.read_near(self.distinct)
            )
            return materialize(catalogue_values, "frequencies")

        return build_allele_annotations(
            *run_concurrently(load_catalogue_values, lambda: self.genes)
        )

    def annotated(self, store: LookupStore) -> DataFrame:
        """Return the ``build_variant_table`` result, using catalogue values from ``store``."""
        calls, annotations = run_concurrently(
            lambda: self.calls, partial(self.annotations, store)
        )
        return build_variant_table(calls, annotations)

    def report(self, reports: Reports) -> None:
        """Report rejected files, files with an unknown build and records on skipped contigs."""
        reports.write_all(
            doubtful_builds=get_build_warnings(self.checked_files),
            skipped_contigs=skipped_contigs(self.sites),
        )


def write_annotation(
    variants: SmallVariants, store: LookupStore, output: Output
) -> DataFrame:
    """Write the ``variants`` table to an already initialised ``output`` and read it back."""

    def write_variants() -> DataFrame:
        table = output.write_table(
            "variants", with_catalogue_membership(variants.annotated(store))
        )
        if output.tsv:
            set_ids = variants.files.select("set_id")
            export_small_variants(
                restore_null_frequencies(table), set_ids, output.export_path("variants")
            )
        return table.drop("listed_in")

    table, _ = run_concurrently(
        write_variants, partial(variants.report, output.reports)
    )
    output.finish(variants.inputs.spark)
    return table
