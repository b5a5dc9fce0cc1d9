"""Structural-variant (SV) annotation stages and the end-to-end job."""

from functools import partial

from pyspark.sql import DataFrame

from locusflow.functions.breakends import target_contig
from locusflow.operators import coverage
from locusflow.operators.headers import get_build_warnings
from locusflow.operators.keyed import RECORD_KEY, RECORD_ALLELE_KEY
from locusflow.operators.pedigrees import get_family_members
from locusflow.operators.structural import describe
from locusflow.operators.structural.callers import (
    detect_callers,
    label_callers,
    extract_sample_evidence,
)
from locusflow.operators.structural.effects import (
    FEATURE_EFFECT_ORDER,
    feature_effects,
    predict_transcript_effects,
)
from locusflow.operators.structural.merge import merge_calls, collect_survivor_sources
from locusflow.operators.structural.table import (
    GENOMIC_ORDER,
    build_sv_table,
    summarize_samples,
)
from locusflow.options import SvOptions
from locusflow.plans.assembly import Assembly
from locusflow.plans.output import Output
from locusflow.runtime.frames import summarize, union_all
from locusflow.runtime.parallel import run_concurrently, spread, stage
from locusflow.runtime.scratch import materialize
from locusflow.sinks.reports import Reports
from locusflow.sinks.tsv import export_feature_effects, export_svs
from locusflow.sources.inputs import Inputs


class DepthTracks:
    """Per-sample coverage tracks loaded from the inputs."""

    def __init__(self, inputs: Inputs):
        self._files = inputs["input_files"]
        self.tracks = materialize(
            coverage.get_latest_coverage_tracks(self._files), "tracks"
        )
        records = spread(inputs["coverage_records"], *RECORD_KEY)
        self._read = materialize(coverage.read_windows(records, self.tracks), "windows")

    @property
    def windows(self) -> DataFrame:
        """Coverage windows that passed validation."""
        return self._read.filter("rejection IS NULL").drop("rejection")

    def report(self, reports: Reports) -> None:
        """Report files that do not have exactly one sample, and quarantine invalid windows."""
        rejected_files = coverage.check_coverage_files(self._files).filter("NOT ok")
        reports.write_all(
            refused_coverage_files=rejected_files.selectExpr(
                "file_id", "file_path", "sample_names"
            ),
            rejected_windows=self._read.filter("rejection IS NOT NULL"),
        )


class StructuralVariants:
    """The SV annotation pipeline. Each stage is built lazily on first access."""

    def __init__(
        self,
        inputs: Inputs,
        options: SvOptions = SvOptions(),
        assembly: Assembly | None = None,
    ):
        self.inputs = inputs
        self.options = options
        self.assembly = assembly or Assembly(inputs)

    @stage
    def checked_files(self) -> DataFrame:
        """All SV files with their detected caller and ``check_builds`` results."""
        return materialize(detect_callers(self.inputs["input_files"]), "files")

    @property
    def files(self) -> DataFrame:
        """Files accepted for annotation."""
        return self.checked_files.filter("ok")

    @property
    def labels(self) -> DataFrame:
        """Each file's caller and version."""
        return label_callers(
            self.checked_files, self.judged, self.options.default_label
        )

    @property
    def verdicts(self) -> DataFrame:
        """Input records classified by ``verdict``, left unmaterialized for single-pass plans."""
        records = spread(self.inputs["sv_records"], *RECORD_KEY)
        return describe.classify_records(records, self.checked_files, self.options)

    @stage
    def judged(self) -> DataFrame:
        """Classified records, materialized so downstream stages do not reparse the input."""
        return materialize(self.verdicts, "judged")

    @stage
    def described(self) -> DataFrame:
        """One row per valid ALT allele in the accepted records."""
        return describe.filter_accepted_svs(describe.parse_sv_alleles(self.judged))

    @property
    def with_mates(self) -> DataFrame:
        """The ``described`` rows plus generated breakend mate records."""
        return describe.add_mates(self.described, self.options)

    @stage
    def identified(self) -> DataFrame:
        """The ``with_mates`` rows, materialized with their assigned IDs."""
        return materialize(describe.assign_ids(self.with_mates, self.options), "svs")

    @stage
    def merged(self) -> DataFrame:
        """The ``identified`` rows, each either retained or mapped to the call it merges into."""
        return merge_calls(self.identified, self.checked_files, self.options)

    @stage
    def kept(self) -> DataFrame:
        """SVs retained after merging, materialized with their caller labels in ``callers``."""
        labelled_svs = self.merged.join(self.labels.drop("caller"), "file_id")
        callers = collect_survivor_sources(labelled_svs, "label").withColumnRenamed(
            "sources", "callers"
        )
        return materialize(
            self.identified.join(callers, ["set_id", "sv_uuid"]), "survivors"
        )

    @stage
    def depth_tracks(self) -> DepthTracks:
        """Per-sample coverage tracks."""
        return DepthTracks(self.inputs)

    def _evidence_with_depth(self, svs: DataFrame) -> DataFrame:
        depth_tracks = self.depth_tracks
        return coverage.with_mean_depth(
            extract_sample_evidence(svs), depth_tracks.windows, depth_tracks.tracks
        )

    def copy_number_calls(self) -> DataFrame:
        """Return per-sample evidence and mean track depth for unmerged copy-number variants."""
        cnvs, _ = run_concurrently(
            lambda: materialize(self.described.filter("depth_relevant"), "svs"),
            lambda: self.depth_tracks,
        )
        return self._evidence_with_depth(cnvs)

    def annotated(self) -> DataFrame:
        """Build the table of merged and annotated SVs."""
        retained_svs, _ = run_concurrently(lambda: self.kept, lambda: self.depth_tracks)
        members = get_family_members(
            self.inputs["pedigree_rows"], self.inputs["input_files"]
        )
        samples = summarize_samples(
            self._evidence_with_depth(retained_svs), members, self.options
        )
        return build_sv_table(retained_svs, samples, self.options)

    def feature_effects(self) -> DataFrame:
        """Return the genes affected by the retained SVs. SVs merged into others produce no rows."""
        retained_svs, models = run_concurrently(
            lambda: self.kept, lambda: self.assembly.models
        )
        return feature_effects(
            predict_transcript_effects(retained_svs, models, self.options.flank)
        )

    def report(self, reports: Reports) -> None:
        """Report build warnings and skipped contigs, and quarantine invalid records and ALTs."""
        skipped_contigs = summarize(
            self.judged.filter("verdict IN ('contig', 'target_contig')"),
            [
                "file_id",
                f"if(verdict = 'contig', chrom, {target_contig('alt_alleles')}) AS chrom",
            ],
            n_records="count(*)",
        )
        rejected_records = self.judged.filter("verdict = 'bad_breakend'")
        rejected_alleles = describe.parse_sv_alleles(self.judged).filter(
            "rejection IS NOT NULL"
        )
        reports.write_all(
            doubtful_builds=get_build_warnings(self.checked_files),
            skipped_contigs=skipped_contigs,
            rejected_svs=union_all(
                [
                    rejected_alleles.selectExpr(*RECORD_ALLELE_KEY, "alt", "rejection"),
                    rejected_records.selectExpr(
                        *RECORD_KEY, "alt_alleles AS alt", "verdict AS rejection"
                    ),
                ]
            ),
        )


def write_annotation(
    svs: StructuralVariants, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Write ``svs`` and ``feature_effects`` to an initialised ``output`` and read them back."""

    def write_svs() -> DataFrame:
        table = output.write_table("svs", svs.annotated(), GENOMIC_ORDER)
        if output.tsv:
            export_svs(table, svs.files, output.export_path("svs"), output.opt_outs)
        return table

    def write_effects() -> DataFrame:
        table = output.write_table(
            "feature_effects", svs.feature_effects(), FEATURE_EFFECT_ORDER
        )
        if output.tsv:
            export_feature_effects(
                table, svs.files, output.export_path("feature_effects")
            )
        return table

    annotated_svs, effects, *_ = run_concurrently(
        write_svs,
        write_effects,
        partial(svs.report, output.reports),
        lambda: svs.depth_tracks.report(output.reports),
    )
    output.finish(svs.inputs.spark)
    return annotated_svs, effects
