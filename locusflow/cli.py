"""Command-line interface. Run with ``python -m locusflow COMMAND`` or through ``spark-submit``."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from locusflow import __version__, jobs
from locusflow.functions.contigs import NUCLEAR_CONTIGS, RELEASES
from locusflow.options import MATE_MODES, AnnotationOptions, SvOptions
from locusflow.plans.output import TSV_FORMATS, Output
from locusflow.plans.runs import RefusedInputError
from locusflow.plans.store import CATALOGUE_KINDS, IncompleteStoreError
from locusflow.queries.index import all_queries
from locusflow.runtime.session import create_session
from locusflow.sinks.tsv import SV_OPT_OUTS

_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    IncompleteStoreError,
    RefusedInputError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or create_session(), args)
    except _USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_store(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs.build_store(
        spark,
        sources={kind: getattr(args, kind) for kind in CATALOGUE_KINDS},
        **_select_args(args, "store", "release", "genome", "region", "notes"),
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = _select_args(args, "assembly", "genome", "refseq", "ensembl")
    jobs.prepare_assembly(spark, release=args.release, **paths)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    output = Output(args.output, args.tsv)
    jobs.refresh_annotation(spark, args.exports, store=args.store, output=output)


def _annotate(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs.annotate_small_variants(
        spark,
        _load_submissions(args),
        output=_output_from_args(args),
        options=AnnotationOptions(
            **_select_args(args, "contig_pattern", "flank", "compat")
        ),
        **_select_args(
            args, "release", "store", "assembly", "genome", "refseq", "ensembl"
        ),
    )


def _annotate_svs(spark: SparkSession, args: argparse.Namespace) -> None:
    options = SvOptions(
        skip_filters=tuple(args.skip_filters),
        **_select_args(
            args, "contig_pattern", "flank", "compat", "mate_mode", "min_overlap"
        ),
        **_select_args(args, "breakend_radius", "default_label", "sequential_ids"),
    )
    jobs.annotate_structural_variants(
        spark,
        _load_submissions(args),
        output=_output_from_args(args),
        options=options,
        **_select_args(args, "release", "store", "assembly", "refseq", "ensembl"),
    )


def _stats(spark: SparkSession, args: argparse.Namespace) -> None:
    columns = ["table_name", "release", "chrom", "n_rows"]
    for row in [
        columns,
        *sorted(jobs.store_stats(spark, args.store).select(*columns).collect()),
    ]:
        print(*row, sep="\t")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    all_queries()[args.name](spark, args.tables).write.parquet(args.output)


def _select_args(args: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(args, name) for name in names}


def _output_from_args(args: argparse.Namespace) -> Output:
    return Output(
        args.output,
        args.tsv,
        tuple(args.opt_out),
        args.strict,
        tuple(args.test_contigs),
    )


def _load_submissions(args: argparse.Namespace) -> list[jobs.Submission]:
    if args.sheet is None:
        return [
            jobs.Submission(
                args.set_id, args.calls, args.pedigree, args.coverage, args.case_id
            )
        ]
    with open(args.sheet, newline="", encoding="utf-8") as sheet_file:
        reader = csv.DictReader(sheet_file, delimiter="\t")
        if not {"set_id", "calls"} <= set(reader.fieldnames or ()):
            raise ValueError(f"{args.sheet} needs the columns set_id and calls")
        return [
            jobs.Submission(
                set_id=row["set_id"],
                calls=row["calls"].split(","),
                pedigree=row.get("pedigree"),
                coverage=row["coverage"].split(",") if row.get("coverage") else (),
                case_id=row.get("case_id") or None,
            )
            for row in reader
        ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="locusflow", description="Annotate genomic variants on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler, coverage=(), opt_out=())
        subparser.add_argument(
            "--store", required=True, help="folder of the lookup store"
        )
        return subparser

    build_parser = add_command(
        "build-store", _build_store, "import catalogues into a lookup store"
    )
    build_parser.add_argument("--release", required=True, choices=RELEASES)
    build_parser.add_argument("--genome", help="indexed FASTA file")
    for kind in CATALOGUE_KINDS:
        build_parser.add_argument(
            f"--{kind.replace('_', '-')}", nargs="+", default=(), metavar="FILE"
        )
    build_parser.add_argument(
        "--region", help="import only population records in CONTIG:START-END"
    )
    build_parser.add_argument("--notes", nargs="+", default=(), metavar="NAME:VERSION")

    prepare_parser = subparsers.add_parser(
        "prepare", help="tile a genome and splice its transcripts, once"
    )
    prepare_parser.set_defaults(run=_prepare)
    prepare_parser.add_argument("--assembly", required=True, help="a new folder")
    prepare_parser.add_argument("--release", required=True, choices=RELEASES)
    prepare_parser.add_argument("--genome", required=True, help="indexed FASTA file")
    prepare_parser.add_argument("--refseq", required=True, metavar="GTF")
    prepare_parser.add_argument("--ensembl", required=True, metavar="GTF")

    annotate_parser = add_command("annotate", _annotate, "annotate small variants")
    _add_annotation_arguments(annotate_parser)
    annotate_parser.add_argument("--genome", help="indexed FASTA file")

    sv_parser = add_command(
        "annotate-svs", _annotate_svs, "merge and annotate structural variants"
    )
    _add_annotation_arguments(sv_parser)
    _add_sv_arguments(sv_parser)

    refresh_parser = add_command(
        "refresh", _refresh, "renew the catalogue cells of small-variant exports"
    )
    refresh_parser.add_argument(
        "--exports", required=True, nargs="+", help="TSV files or their folders"
    )
    refresh_parser.add_argument("--output", required=True, help="a new folder")
    refresh_parser.add_argument("--tsv", choices=TSV_FORMATS, default="tsv")

    add_command("stats", _stats, "count the rows of a lookup store")

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on Parquet input tables"
    )
    query_parser.set_defaults(run=_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    return parser


def _add_annotation_arguments(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--calls", nargs="+", metavar="VCF", help="the call files of one set"
    )
    input_group.add_argument(
        "--sheet",
        help="TSV file with one set per row, and the columns set_id, calls and optionally case_id, "
        "pedigree and coverage; several files are separated by commas",
    )
    parser.add_argument("--pedigree", metavar="PED")
    parser.add_argument("--set-id", default=".")
    parser.add_argument("--case-id")
    parser.add_argument("--release", required=True, choices=RELEASES)
    parser.add_argument(
        "--assembly", help="folder from 'prepare', in place of genome and GTF files"
    )
    parser.add_argument("--refseq", metavar="GTF")
    parser.add_argument("--ensembl", metavar="GTF")
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument("--tsv", choices=TSV_FORMATS, help="also export for a database")
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if the store lacks a contig or a set is refused",
    )
    parser.add_argument(
        "--test-contigs",
        nargs="+",
        default=NUCLEAR_CONTIGS,
        metavar="CONTIG",
        help="where the store should have rows; all main contigs by default",
    )
    parser.add_argument("--contig-pattern", default=AnnotationOptions.contig_pattern)
    parser.add_argument("--flank", type=int, default=AnnotationOptions.flank)
    parser.add_argument(
        "--compat", action="store_true", help="agree with existing variant databases"
    )


def _add_sv_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--coverage", nargs="+", default=(), metavar="VCF")
    parser.add_argument(
        "--skip-filters", nargs="*", default=SvOptions.skip_filters, metavar="FILTER"
    )
    parser.add_argument("--mate-mode", choices=MATE_MODES, default=SvOptions.mate_mode)
    parser.add_argument("--min-overlap", type=float, default=SvOptions.min_overlap)
    parser.add_argument(
        "--breakend-radius",
        type=lambda value: None if value == "none" else int(value),
        default=SvOptions.breakend_radius,
        help="in bases; 'none' leaves breakends and insertions unmerged",
    )
    parser.add_argument(
        "--default-label", help="label for files of unrecognised callers"
    )
    parser.add_argument("--sequential-ids", action="store_true")
    parser.add_argument("--opt-out", nargs="+", default=(), choices=SV_OPT_OUTS)
