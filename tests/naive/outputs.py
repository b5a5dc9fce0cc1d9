"""Naive reference implementations of the annotated tables and their TSV exports."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache

from tests.naive.alleles import (
    frequency_join,
    format_genotype_cell,
    annotate_from_catalogue,
    normalize_alleles,
)
from tests.naive.effects import analyses
from tests.naive.scans import POPULATION_KINDS, accepted_builds, males
from tests.naive.store import allele_tables, db_info_export, store_completeness
from tests.naive.structural import (
    annotate_sv_feature_effects,
    evidence,
    stream_sv_merge,
    sv_coverage,
    sv_describe,
)
from tests.naive.values import (
    ALLELE,
    RECORD_ALLELE,
    browser_bin,
    format_cell,
    contig_number,
    group_by,
    index_by,
    get_key,
    is_non_par_x,
    zygosity,
    zygosity_counts,
)

CUT_OFF = datetime(2024, 7, 1, tzinfo=UTC)


def interval_bin(t):
    return [
        row | dict(kind=kind, bin=browser_bin(row["start"], row["end"]))
        for kind, rows in (
            ("small_variants", normalize_alleles(t)),
            ("sv", sv_describe(t)),
        )
        for row in rows
    ]


@cache
def annotate_small_variants(t):
    return [
        row
        | gene
        | dict(
            bin=browser_bin(row["start"], row["end"]),
            info="{}",
            genotype=format_genotype_cell(row["calls"]),
        )
        for row in frequency_join(t)
        for gene in analyses(t)[get_key(row, ALLELE)]["genes"]
    ]


def annotate_batch_resume(t):
    accepted = accepted_builds(t)
    rows = group_by(annotate_small_variants(t), "file_id")
    return [
        file
        | dict(
            status="done" if file_id in accepted else "refused",
            run_no=1 if file["received_at"] < CUT_OFF else 2,
        )
        | dict(
            n_rows=len(rows[(file_id,)]),
            n_alleles=len(group_by(rows[(file_id,)], *RECORD_ALLELE)),
        )
        for file_id, file in t.files("small_variants").items()
    ]


def _format_cells(row):
    nested_columns = ("calls", "cells", "fields", "members", "samples", "sv")
    return {
        name: format_cell(value)
        for name, value in row.items()
        if name not in nested_columns
    }


def _format_frequency(value):
    if value == 0 or value >= 0.001:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)):E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{exponent}"


def small_variant_export(t):
    lines = []
    for (file_id,), rows in group_by(annotate_small_variants(t), "file_id").items():
        for row_no, row in enumerate(
            sorted(rows, key=lambda r: get_key(r, (*RECORD_ALLELE, "gene_key"))), 1
        ):
            lines.append(
                _format_variant_cells(row) | dict(file_id=file_id, row_no=row_no)
            )
    return lines


def _format_variant_cells(row):
    return _format_cells(row) | {
        f"{kind}_frequency": (
            _format_frequency(row[f"{kind}_frequency"])
            if kind in row["listed_in"]
            else "0"
        )
        for kind in POPULATION_KINDS
    }


def annotation_refresh(t):
    old_rows = annotate_from_catalogue(
        t, allele_tables(t, lambda file: file["received_at"] < CUT_OFF)
    )
    old_cells = {
        get_key(row, RECORD_ALLELE): _format_variant_cells(row) for row in old_rows
    }
    return [
        line
        | dict(
            start=int(line["start"]),
            column_name=name,
            old_value=old,
            new_value=line[name],
        )
        for line in small_variant_export(t)
        for name, old in old_cells[
            tuple(map(int, get_key(line, RECORD_ALLELE)))
        ].items()
        if name.startswith(("in_clinvar", *POPULATION_KINDS)) and old != line[name]
    ]


def _format_json_cell(value):
    return json.dumps(
        value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    ).replace('"', '"""')


@cache
def annotate_structural_variants(t):
    depths = index_by(sv_coverage(t), *RECORD_ALLELE, "sample_name")
    male_samples = males(t)
    rows = []
    for sv in stream_sv_merge(t):
        samples = {}
        for name, cell in sv["cells"].items():
            call, depth = evidence(sv, cell), depths.get(
                (*get_key(sv, RECORD_ALLELE), name), {}
            )
            samples[name] = call | dict(
                amq=depth.get("amq"),
                anc=depth.get("anc") if call["anc"] is None else call["anc"],
            )
        non_par_x = is_non_par_x(sv["release"], sv["chromosome"], sv["start"])
        zygosities = [
            zygosity(c["gt"], non_par_x and (sv["set_id"], name) in male_samples)
            for name, c in samples.items()
        ]
        info = {
            f"{kind}Carriers": sv[f"{kind}_carriers"]
            for kind in ("affected", "background", "unaffected")
        }
        bins = dict.fromkeys(["bin", "bin2"], browser_bin(sv["start"], sv["end"]))
        if sv["sv_type"] == "BND":
            info |= dict(chr2=sv["chromosome2"], pos2=sv["pos2"])
            bins["bin2"] = browser_bin(sv["start"] + 1, sv["start"] + 1)
        genotypes = {
            name: {k: v for k, v in call.items() if v not in (None, [])}
            for name, call in samples.items()
        }
        rows.append(
            sv
            | bins
            | zygosity_counts(zygosities)
            | dict(
                chromosome_no=contig_number(sv["chromosome"]),
                chromosome_no2=contig_number(sv["chromosome2"]),
            )
            | dict(
                callers=list(dict.fromkeys(member["label"] for member in sv["members"]))
            )
            | dict(
                sv_sub_type=sv["sv_type"],
                info=_format_json_cell(info),
                genotype=_format_json_cell(genotypes),
                samples=samples,
            )
        )
    return rows


def sv_caller_provenance(t):
    return annotate_structural_variants(t)


def _genomic_sort_key(sv):
    return sv["chromosome_no"] or 99, sv["start"], sv["end"], sv["sv_uuid"]


def sv_export(t):
    return [
        _format_cells(sv) | dict(row_no=row_no, caller=";".join(sv["callers"]))
        for svs in group_by(annotate_structural_variants(t), "set_id").values()
        for row_no, sv in enumerate(sorted(svs, key=_genomic_sort_key), 1)
    ]


def sv_export_legacy(t):
    return [row | dict(info="{}") for row in sv_export(t)]


def feature_effects_export(t):
    return list(map(_format_cells, annotate_sv_feature_effects(t)))


def sv_tsv_scan(t):
    full_rows = [
        sv
        | call
        | dict(layout="full", sample_name=name, caller=";".join(sv["callers"]))
        | dict(pos2=sv["pos2"] if sv["sv_type"] == "BND" else None)
        for sv in annotate_structural_variants(t)
        for name, call in sv["samples"].items()
    ]
    return full_rows + [
        row | dict(layout="legacy", chromosome2=None, pos2=None, num_het=None)
        for row in full_rows
    ]


def annotate_submissions(t):
    accepted = accepted_builds(t)
    versions = group_by(db_info_export(t), "genomebuild")
    incomplete_releases = {
        row["release"]
        for row in store_completeness(t)
        if row["chrom"] == "22" and not row["ok"]
    }
    outputs = {
        "small_variants": [annotate_small_variants(t), []],
        "sv": [annotate_structural_variants(t), annotate_sv_feature_effects(t)],
    }
    runs = []
    for (set_id, kind), files in group_by(
        t.files(*outputs).values(), "set_id", "kind"
    ).items():
        release = files[0]["genome_release"]
        status = "incomplete_store" if release in incomplete_releases else "done"
        status = (
            status
            if all(file["file_id"] in accepted for file in files)
            else "wrong_build"
        )
        succeeded = status == "done"
        variants, effects = (
            [row for row in rows if succeeded and row["set_id"] == set_id]
            for rows in outputs[kind]
        )
        lines = variants + effects
        runs.append(
            dict(
                set_id=set_id, kind=kind, status=status, exit_status=int(not succeeded)
            )
            | dict(n_variant_rows=len(variants), n_effect_rows=len(effects))
            | dict(n_version_rows=succeeded * len(versions[(release,)]))
            | dict(
                n_genes=len({row.get("ensembl_gene_id") for row in lines} - {None, "."})
            )
            | dict(set_cells=[f"set-{set_id}"] * bool(lines))
            | dict(
                case_cells=sorted(
                    {
                        "." if row["case_id"] is None else f"case-{row['case_id']}"
                        for row in lines
                    }
                )
            )
        )
    return runs
