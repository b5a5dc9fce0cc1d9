"""Reference implementations of the called-allele, genotype and catalogue annotation queries."""

from functools import cache

from tests.naive.scans import accepted_builds, genome, males
from tests.naive.store import (
    FREQUENCY_TABLES,
    clinvar_import,
    hgmd_import,
    normalize,
    stream_frequency_upsert,
)
from tests.naive.values import (
    ALLELE,
    MAIN_CONTIG,
    normalize_contig,
    cells,
    contig_number,
    parse_float,
    get_element,
    group_by,
    index_by,
    parse_int,
    is_bases,
    get_key,
    is_missing,
    is_non_par_x,
    safe_divide,
    recode_genotype,
    overlap_length,
    zygosity,
    zygosity_counts,
)


def _call(name, cell, allele_no, hemizygous):
    gt = recode_genotype(cell.get("GT"), allele_no)
    depth = get_element(cell.get("AD"), allele_no)
    ad = (
        0
        if is_missing(cell.get("AD"))
        else -1 if depth is None else parse_int(depth, 0)
    )
    gq = parse_int(cell.get("GQ"), parse_float(cell.get("SQ")) or 0)
    return dict(
        sample_name=name,
        gt=gt,
        ad=ad,
        dp=parse_int(cell.get("DP"), 0),
        gq=gq,
        zygosity=zygosity(gt, hemizygous),
    )


@cache
def allele_split(t):
    builds = accepted_builds(t)
    male_samples = males(t)
    rows = []
    for record, file in t.with_files("small_variant_records", "small_variants"):
        if file["file_id"] not in builds or not MAIN_CONTIG.fullmatch(record["chrom"]):
            continue
        release = file["genome_release"]
        chrom = normalize_contig(record["chrom"])
        display_chrom = (
            record["chrom"].removeprefix("chr")
            if builds[file["file_id"]] == "HG19"
            else record["chrom"]
        )
        in_non_par_x = is_non_par_x(release, chrom, record["pos"])
        for allele_no, alt in enumerate((record["alt_alleles"] or "").split(","), 1):
            if is_bases(alt):
                calls = [
                    _call(
                        name,
                        cell,
                        allele_no,
                        in_non_par_x and (file["set_id"], name) in male_samples,
                    )
                    for name, cell in sorted(cells(record, file).items())
                ]
                rows.append(
                    dict(
                        file_id=file["file_id"],
                        line_no=record["line_no"],
                        allele_no=allele_no,
                    )
                    | dict(
                        set_id=file["set_id"],
                        case_id=file["case_id"],
                        release=release,
                        chrom=chrom,
                    )
                    | dict(
                        chromosome=display_chrom,
                        chromosome_no=contig_number(chrom),
                        pos=record["pos"],
                    )
                    | dict(
                        reference=record["ref_allele"].upper(),
                        alternative=alt.upper(),
                        calls=calls,
                    )
                )
    return rows


@cache
def normalize_alleles(t):
    rows = []
    for row in genotype_counts(t):
        bases = genome(t)[row["release"], row["chrom"]]
        start, ref, alt = normalize(
            bases, row["pos"], row["reference"], row["alternative"]
        )
        var_type = (
            "indel" if len(ref) != len(alt) else "snv" if len(ref) == 1 else "mnv"
        )
        rows.append(
            row
            | dict(
                start=start,
                end=start + len(ref) - 1,
                reference=ref,
                alternative=alt,
                var_type=var_type,
            )
        )
    return rows


def genotype_recode(t):
    return [row | call for row in allele_split(t) for call in row["calls"]]


def genotype_counts(t):
    return [
        row | zygosity_counts([call["zygosity"] for call in row["calls"]])
        for row in allele_split(t)
    ]


def format_genotype_cell(calls):
    template = '"{name}":{{"gt":"{gt}","ad":{ad},"dp":{dp},"gq":{gq}}}'.replace(
        '"', '"""'
    )
    return (
        "{"
        + ",".join(
            template.format(name=c["sample_name"].replace('"""', ""), **c)
            for c in calls
        )
        + "}"
    )


def genotype_map(t):
    return [
        row | dict(genotype=format_genotype_cell(row["calls"]))
        for row in allele_split(t)
    ]


@cache
def frequency_join(t):
    return annotate_from_catalogue(t, stream_frequency_upsert(t) + clinvar_import(t))


def annotate_from_catalogue(t, catalogue_rows):
    catalogue_index = index_by(
        catalogue_rows,
        "table_name",
        "release",
        "chrom",
        "start",
        "ref",
        "alt",
    )
    rows = []
    for row in normalize_alleles(t):
        allele_key = get_key(row, ALLELE)
        annotations = dict(
            in_clinvar=("clinvar_var", *allele_key) in catalogue_index, listed_in=[]
        )
        for source, table in FREQUENCY_TABLES.items():
            supports_release = row["release"] == "GRCh37" or source.startswith("gnomad")
            match = (
                catalogue_index.get((table, *allele_key), {})
                if supports_release
                else {}
            )
            annotations["listed_in"] += [source] if match else []
            for name, column in dict(
                frequency="af", homozygous="hom", heterozygous="het", hemizygous="hemi"
            ).items():
                annotations[f"{source}_{name}"] = match.get(column, 0)
        annotations["max_frequency"] = max(
            annotations[f"{source}_frequency"] for source in FREQUENCY_TABLES
        )
        rows.append(row | annotations)
    return rows


def stream_annotate_alleles(t):
    return frequency_join(t)


def stream_cohort_counts(t):
    last_per_file = index_by(normalize_alleles(t), "file_id", *ALLELE).values()
    return [
        rows[0]
        | dict(n_files=len(rows))
        | {
            column: sum(r[column] for r in rows)
            for column in ("num_het", "num_hom_alt", "num_hemi_alt")
        }
        for rows in group_by(last_per_file, *ALLELE).values()
    ]


def reference_allele_check(t):
    counts = {
        i: dict(file_id=i, n_match=0, n_mismatch=0, n_unknown=0)
        for i in t.files("small_variants")
    }
    for record, file in t.with_files("small_variant_records", "small_variants"):
        bases, ref = (
            genome(t)[file["genome_release"], normalize_contig(record["chrom"])],
            record["ref_allele"].upper(),
        )
        genome_ref = "".join(bases.get(record["pos"] + i, "N") for i in range(len(ref)))
        counts[file["file_id"]][
            (
                "n_unknown"
                if "N" in genome_ref
                else "n_match" if genome_ref == ref else "n_mismatch"
            )
        ] += 1
    return [
        c
        | dict(
            mismatch_rate=safe_divide(c["n_mismatch"], c["n_match"] + c["n_mismatch"])
        )
        for c in counts.values()
    ]


def hgmd_locus_overlap(t):
    loci = group_by(hgmd_import(t), "release", "chrom")
    return [
        row
        | dict(
            locus_start=locus["start"],
            locus_end=locus["end"],
            variation_name=locus["variation_name"],
        )
        for row in normalize_alleles(t)
        for locus in loci[row["release"], row["chrom"]]
        if overlap_length(row["start"], row["end"], locus["start"] + 1, locus["end"])
    ]
