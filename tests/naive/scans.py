"""Naive reference scans of uploads, headers, pedigrees, genomes, transcripts and coverage."""

import re
from collections import defaultdict
from functools import cache

from tests.naive.values import (
    normalize_contig,
    cells,
    parse_float,
    group_by,
    index_by,
    parse_int,
    is_bases,
    is_missing,
    parse_info,
    safe_divide,
    reverse_complement,
    sample_names,
    overlap_length,
)

POPULATION_KINDS = ("exac", "thousand_genomes", "gnomad_exomes", "gnomad_genomes")


def _validate_line(text, fields):
    if not text:
        return "blank"
    if text.startswith("#"):
        return "header"
    if len(fields) < 8:
        return "bad_columns"
    if is_missing(fields[0]):
        return "bad_chrom"
    if not re.fullmatch("[0-9]{1,9}", fields[1]):
        return "bad_pos"
    if not is_bases(fields[3]):
        return "bad_ref"
    return "bad_qual" if fields[5] != "." and parse_float(fields[5]) is None else "ok"


def vcf_validation(t):
    rows = []
    for _, line in sorted(
        index_by(t.rows("upload_lines"), "upload_id", "line_no").items()
    ):
        text = (line["line_text"] or "").removesuffix("\r")
        fields = text.split("\t") if text else []
        rows.append(
            {
                **line,
                "fields": fields,
                "n_fields": len(fields),
                "verdict": _validate_line(text, fields),
            }
        )
    return rows


def vcf_scan(t):
    def split_field(text, separator):
        return [] if is_missing(text) else text.split(separator)

    sites = []
    for lines in group_by(
        [r for r in vcf_validation(t) if r["verdict"] == "ok"], "upload_id"
    ).values():
        for record_no, line in enumerate(lines, 1):
            chrom, pos, vcf_id, ref, alt, qual, filters, info, *genotype_fields = line[
                "fields"
            ]
            entries = sorted(parse_info(info).items())
            sites.append(
                line
                | dict(
                    record_no=record_no,
                    chrom=chrom,
                    pos=int(pos),
                    ref=ref,
                    alts=split_field(alt, ","),
                )
                | dict(
                    vcf_id=None if is_missing(vcf_id) else vcf_id,
                    qual=parse_float(qual),
                )
                | dict(
                    filters=split_field(filters, ";"),
                    format_keys=split_field("".join(genotype_fields[:1]), ":"),
                )
                | dict(
                    info=[
                        key if value is None else f"{key}={value}"
                        for key, value in entries
                    ]
                )
                | dict(samples=genotype_fields[1:], n_samples=len(genotype_fields[1:]))
            )
    return sites


def stream_vcf_ingest(t):
    return vcf_scan(t)


def stream_upload_hourly(t):
    statuses_by_hour = defaultdict(list)
    for line in vcf_validation(t):
        statuses_by_hour[
            line["sent_at"].replace(minute=0, second=0, microsecond=0)
        ].append(line["verdict"])
    rows = []
    for hour, statuses in statuses_by_hour.items():
        n_valid = statuses.count("ok")
        n_invalid = sum(s.startswith("bad_") for s in statuses)
        rows.append(
            dict(
                hour_start=hour,
                n_lines=len(statuses),
                n_ok=n_valid,
                n_bad=n_invalid,
                bad_share=safe_divide(n_invalid, n_valid + n_invalid),
            )
        )
    return rows


def header_fields(line):
    row = dict.fromkeys(
        ["header_key", "header_value", "declared_id", "contig_length", "samples"]
    )
    if line.startswith("#CHROM"):
        return row | dict(
            header_key="CHROM", samples=sample_names({"header_lines": [line]})
        )
    if line.startswith("##"):
        key, separator, value = line[2:].partition("=")
        row |= dict(header_key=key, header_value=value if separator else None)
        if value.startswith("<ID="):
            row["declared_id"] = re.split("[,>]", value[4:])[0]
        if key == "contig":
            attributes = re.sub('"[^"]*"', "", value).strip("<>").split(",")
            lengths = [
                a.removeprefix("length=") for a in attributes if a.startswith("length=")
            ]
            row["contig_length"] = parse_int(lengths[0]) if lengths else None
    return row


def vcf_header_catalog(t):
    return [
        dict(file_id=file_id, header_no=header_no, **header_fields(line))
        for file_id, file in t.files(
            "small_variants", "sv", "coverage", *POPULATION_KINDS
        ).items()
        for header_no, line in enumerate(file["header_lines"], 1)
    ]


@cache
def genome_build_check(t):
    rows = []
    for file_id, file in t.files("small_variants", "sv").items():
        build, release = None, file["genome_release"]
        for line in map(header_fields, file["header_lines"]):
            if line["declared_id"] in ("1", "chr1") and line["contig_length"] in (
                249250621,
                248956422,
            ):
                is_grch37 = line["contig_length"] == 249250621
                build_names = ("GRCH37", "HG19") if is_grch37 else ("GRCH38", "HG38")
                build = build_names[line["declared_id"] == "chr1"]
                release = "GRCh37" if is_grch37 else "GRCh38"
                break
        rows.append(
            dict(
                file_id=file_id,
                release=file["genome_release"],
                build=build,
                ok=release == file["genome_release"],
            )
        )
    return rows


def accepted_builds(t):
    return {row["file_id"]: row["build"] for row in genome_build_check(t) if row["ok"]}


def vcf_calls(t):
    rows = []
    for record, file in t.with_files("small_variant_records", "small_variants"):
        for sample_no, (name, cell) in enumerate(cells(record, file).items(), 1):
            call = {key: value for key, value in cell.items() if not is_missing(value)}
            fields = [f"{key}={value}" for key, value in call.items()]
            rows.append(
                record
                | dict(
                    sample_name=name,
                    sample_no=sample_no,
                    gt=call.get("GT"),
                    call_fields=fields,
                )
            )
    return rows


def record_end(record):
    end = parse_int(parse_info(record["info"]).get("END"), -1)
    return (
        end if end >= record["pos"] else record["pos"] + len(record["ref_allele"]) - 1
    )


def in_region(record):
    return (
        normalize_contig(record["chrom"]) == "6"
        and overlap_length(record["pos"], record_end(record), 1_200_000, 182_500_000)
        > 0
    )


def region_scan(t):
    pairs = t.with_files("small_variant_records", "small_variants") + t.with_files(
        "sv_records", "sv"
    )
    pairs += t.with_files("population_records", *POPULATION_KINDS)
    return [
        r | dict(kind=file["kind"], end=record_end(r))
        for r, file in pairs
        if in_region(r)
    ]


@cache
def genome(t):
    """Return the reference bases, indexed by (release, contig) and then by position."""
    contigs = defaultdict(dict)
    for line in t.rows("genome_lines"):
        contigs[line["genome_release"], normalize_contig(line["chrom"])].update(
            enumerate(line["bases"].upper(), line["start_pos"])
        )
    return contigs


def genome_scan(t):
    rows = []
    for (release, chrom), bases in list(genome(t).items()):
        for tile_no in {(position - 1) // 1000 for position in bases}:
            positions = range(tile_no * 1000 + 1, tile_no * 1000 + 1001)
            seq = "".join(bases.get(position, "N") for position in positions)
            n_present = sum(position in bases for position in positions)
            rows.append(
                dict(
                    release=release,
                    chrom=chrom,
                    tile_no=tile_no,
                    bases=seq,
                    n_present=n_present,
                )
            )
    return rows


@cache
def pedigree_scan(t):
    first_family, individuals = {}, {}
    for row, file in t.with_files("pedigree_rows", "pedigree"):
        if (
            first_family.setdefault(row["file_id"], row["family_name"])
            == row["family_name"]
        ):
            parents = {
                p: None if is_missing(row[p]) or row[p] == "0" else row[p]
                for p in ("father", "mother")
            }
            individuals[file["set_id"], row["sample_name"]] = (
                row
                | parents
                | dict(
                    set_id=file["set_id"],
                    sex={1: "male", 2: "female"}.get(row["sex"], "unknown"),
                    affected={1: False, 2: True}.get(row["affected"]),
                )
            )
    return list(individuals.values())


def males(t):
    return {
        (p["set_id"], p["sample_name"]) for p in pedigree_scan(t) if p["sex"] == "male"
    }


@cache
def transcript_scan(t):
    transcripts = []
    exon_rows = [
        row | dict(chrom=normalize_contig(row["chrom"]))
        for row in t.rows("transcript_exons")
    ]
    for (release, source, accession), rows in group_by(
        exon_rows, "genome_release", "gene_source", "accession"
    ).items():
        model = {
            name: min(
                (row[name] for row in rows if row[name] is not None), default=None
            )
            for name in (
                "gene_id",
                "alt_gene_id",
                "chrom",
                "strand",
                "cds_start",
                "cds_end",
            )
        }
        exons = sorted({(row["exon_start"], row["exon_end"]) for row in rows})
        positions = [p for start, end in exons for p in range(start, end + 1)]
        spliced = "".join(
            genome(t)[release, model["chrom"]].get(p, "N") for p in positions
        )
        if model["strand"] == "-":
            positions, spliced = positions[::-1], reverse_complement(spliced)
        coding = None not in (model["cds_start"], model["cds_end"])
        cds = [
            p
            for p in positions
            if coding and model["cds_start"] <= p <= model["cds_end"]
        ]
        transcripts.append(
            model
            | dict(
                release=release,
                gene_source=source,
                accession=accession,
                exons=exons,
                n_exons=len(exons),
            )
            | dict(
                tx_start=min(positions),
                tx_end=max(positions),
                coding=coding,
                cds_length=len(cds),
            )
            | dict(
                spliced=spliced,
                base_at=dict(zip(positions, spliced)),
                positions=positions,
                cds=cds,
            )
        )
    return transcripts


def coverage_tracks(t):
    files = sorted(
        t.files("coverage").values(), key=lambda f: (f["file_rank"], f["file_id"])
    )
    return {
        (f["set_id"], *sample_names(f)): f["file_id"]
        for f in files
        if len(sample_names(f)) == 1
    }


@cache
def coverage_scan(t):
    track_file_ids = set(coverage_tracks(t).values())
    windows = []
    for record, file in t.with_files("coverage_records", "coverage"):
        if file["file_id"] in track_file_ids:
            ((name, cell),) = cells(record, file).items()
            end = parse_int(parse_info(record["info"]).get("END"))
            cv = parse_float(cell.get("CV"))
            mq = parse_float(cell.get("MQ"))
            if None not in (end, cv, mq) and end >= record["pos"]:
                windows.append(
                    record
                    | dict(
                        set_id=file["set_id"],
                        sample_name=name,
                        release=file["genome_release"],
                    )
                    | dict(
                        chrom=normalize_contig(record["chrom"]),
                        start=record["pos"],
                        end=end,
                        cv=cv,
                        mq=mq,
                    )
                )
    return windows
