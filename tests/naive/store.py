"""Naive reference implementations of the lookup tables and their release metadata."""

from collections import Counter
from functools import cache

from tests.naive.scans import POPULATION_KINDS, genome, in_region
from tests.naive.values import (
    AUTOSOMES,
    normalize_contig,
    parse_float,
    get_element,
    group_by,
    index_by,
    parse_int,
    is_bases,
    parse_info,
)

FREQUENCY_TABLES = dict(
    zip(
        POPULATION_KINDS,
        ("exac_var", "thousand_genomes_var", "gnomad_exome_var", "gnomad_genome_var"),
    )
)


def normalize(bases, start, ref, alt):
    """Left-align and trim an allele one base at a time, returning ``(start, ref, alt)``."""
    if ref == alt:
        return start, ref, alt
    while ref[-1] == alt[-1]:
        if min(len(ref), len(alt)) == 1:
            if start - 1 not in bases:
                break
            start -= 1
            ref, alt = bases[start] + ref, bases[start] + alt
        ref, alt = ref[:-1], alt[:-1]
    while min(len(ref), len(alt)) > 1 and ref[0] == alt[0]:
        start, ref, alt = start + 1, ref[1:], alt[1:]
    return start, ref, alt


def _counts(kind, info, alt_index, n_alts):
    def get_count(key, default=0):
        use_second_value = (
            kind == "exac" and n_alts == 1 and "," in (info.get(key) or "")
        )
        return parse_int(
            get_element(info.get(key), 1 if use_second_value else alt_index), default
        )

    if kind == "exac":
        return get_count("AC_Het"), get_count("AC_Hom"), get_count("AC_Hemi")
    if kind == "thousand_genomes":
        return get_count("Het"), get_count("Hom"), get_count("Hemi")
    hemi = get_count("AC_male", get_count("AC_XY")) if "nonpar" in info else 0
    return get_count("AC") - hemi - 2 * get_count("nhomalt"), get_count("nhomalt"), hemi


def _parse_frequency_records(t, pairs):
    for record, file in pairs:
        release = file["genome_release"]
        chrom = normalize_contig(record["chrom"])
        info = parse_info(record["info"])
        alts = (record["alt_alleles"] or "").split(",")
        for alt_index, raw_alt in enumerate(alts):
            if is_bases(raw_alt):
                raw_allele = (
                    record["pos"],
                    record["ref_allele"].upper(),
                    raw_alt.upper(),
                )
                start, ref, alt = normalize(genome(t)[release, chrom], *raw_allele)
                het, hom, hemi = _counts(file["kind"], info, alt_index, len(alts))
                yield (
                    dict(
                        file_id=file["file_id"],
                        table_name=FREQUENCY_TABLES[file["kind"]],
                    )
                    | dict(
                        release=release,
                        chrom=chrom,
                        start=start,
                        end=start + len(ref) - 1,
                    )
                    | dict(ref=ref, alt=alt, too_long=max(len(ref), len(alt)) > 1000)
                    | dict(het=het, hom=hom, hemi=hemi)
                    | dict(af=parse_float(get_element(info.get("AF"), alt_index), 0.0))
                )


def _build_frequency_rows(t, pairs):
    valid_rows = [
        row for row in _parse_frequency_records(t, pairs) if not row["too_long"]
    ]
    return list(
        index_by(
            valid_rows, "table_name", "release", "chrom", "start", "ref", "alt"
        ).values()
    )


def catalogue_import_audit(t):
    stored_counts = Counter(row["file_id"] for row in stream_frequency_upsert(t))
    source_rows = _parse_frequency_records(
        t, t.with_files("population_records", *POPULATION_KINDS)
    )
    return [
        rows[0]
        | dict(n_alleles=len(rows), n_too_long=sum(row["too_long"] for row in rows))
        | dict(n_stored=stored_counts[file_id])
        | dict(
            n_superseded=sum(not row["too_long"] for row in rows)
            - stored_counts[file_id]
        )
        for (file_id,), rows in group_by(source_rows, "file_id").items()
    ]


@cache
def stream_frequency_upsert(t):
    return _build_frequency_rows(
        t, t.with_files("population_records", *POPULATION_KINDS)
    )


def exac_import(t):
    return [
        row for row in stream_frequency_upsert(t) if row["table_name"] == "exac_var"
    ]


def thousand_genomes_import(t):
    return [
        row
        for row in stream_frequency_upsert(t)
        if row["table_name"] == "thousand_genomes_var"
    ]


def gnomad_import(t):
    return [
        row
        for row in stream_frequency_upsert(t)
        if row["table_name"].startswith("gnomad")
    ]


def _complete_rows(t, kind, is_valid_header, *required):
    for row, file in t.with_files(f"{kind}_rows", kind):
        values = [
            row[name]
            for name in (
                "genome_release",
                "chromosome",
                "start_pos",
                "end_pos",
                *required,
            )
        ]
        if (
            is_valid_header("".join(file["header_lines"][:1]).split("\t"))
            and None not in values
        ):
            release, contig, start, end = values[:4]
            yield row | dict(
                release=release,
                chrom=normalize_contig(contig),
                start=start,
                end=end,
                file=file,
            )


def clinvar_import(t, wanted=lambda file: True):
    columns = [
        "release",
        "chromosome",
        "start",
        "end",
        "bin",
        "reference",
        "alternative",
    ]
    rows = [
        row
        | dict(table_name="clinvar_var", ref=row["reference"], alt=row["alternative"])
        for row in _complete_rows(
            t, "clinvar", lambda header: header[:7] == columns, *columns[5:]
        )
        if wanted(row["file"])
        and max(len(row["reference"]), len(row["alternative"])) < 1000
    ]
    return [
        group[-1]
        for group in group_by(rows, "release", "chrom", "start", "ref", "alt").values()
    ]


def allele_tables(t, wanted):
    """Return the frequency and ClinVar rows from files matching the ``wanted`` predicate."""
    pairs = [
        pair
        for pair in t.with_files("population_records", *POPULATION_KINDS)
        if wanted(pair[1])
    ]
    return _build_frequency_rows(t, pairs) + clinvar_import(t, wanted)


def hgmd_import(t):
    columns = ["release", "chromosome", "start", "end", "bin", "variation_name"]
    rows = _complete_rows(t, "hgmd", lambda header: header == columns, "variation_name")
    loci = group_by(rows, "release", "chrom", "start", "end").values()
    return [group[-1] | dict(table_name="hgmd_locus", ref="", alt="") for group in loci]


def build_lookup_store(t):
    defaults = dict.fromkeys(["het", "hom", "hemi", "af", "variation_name"])
    return [
        defaults | row
        for row in stream_frequency_upsert(t) + clinvar_import(t) + hgmd_import(t)
    ]


def _compute_statistics(rows):
    statistics = []
    for (table,), table_rows in group_by(rows, "table_name").items():
        for row_no, ((release, chrom), group) in enumerate(
            sorted(group_by(table_rows, "release", "chrom").items()), 1
        ):
            starts = [row["start"] for row in group]
            statistics.append(
                dict(table_name=table, release=release, chrom=chrom, n_rows=len(group))
                | dict(row_no=row_no, min_start=min(starts), max_start=max(starts))
            )
    return statistics


def lookup_store_stats(t):
    return _compute_statistics(build_lookup_store(t))


def store_region_rebuild(t):
    pairs = t.with_files("population_records", "gnomad_exomes")
    region_pairs = [
        (r, file)
        for r, file in pairs
        if file["genome_release"] == "GRCh37" and in_region(r)
    ]
    unchanged_rows = [
        r
        for r in build_lookup_store(t)
        if (r["table_name"], r["release"]) != ("gnomad_exome_var", "GRCh37")
    ]
    return _compute_statistics(unchanged_rows + _build_frequency_rows(t, region_pairs))


def store_completeness(t):
    rows_by_key = group_by(stream_frequency_upsert(t), "release", "table_name", "chrom")
    expected_keys = [
        (release, table, chrom)
        for release in ("GRCh37", "GRCh38")
        for table in FREQUENCY_TABLES.values()
        for chrom in [*AUTOSOMES, "X", "Y"]
        if release == "GRCh37" or table.startswith("gnomad")
    ]
    expected_keys.remove(("GRCh37", "gnomad_genome_var", "Y"))
    return [
        dict(
            zip(("release", "table_name", "chrom"), key),
            n_rows=len(rows_by_key[key]),
            ok=bool(rows_by_key[key]),
        )
        for key in expected_keys
    ]


def release_info_upsert(t):
    versions = {}
    for row in sorted(t.rows("release_entries"), key=lambda row: row["entry_no"]):
        name, version, *_ = f"{row['entry'] or ''}:".split(":")
        if name and version:
            versions[row["genome_release"], name] = row | dict(
                db_name=name, release=version
            )
    return [versions[key] for key in sorted(versions)]


def db_info_export(t):
    return [
        dict(genomebuild=build, db_name=row["db_name"], row_no=row_no)
        | dict(release="1.0.0" if row["db_name"] == "tool" else row["release"])
        for (build,), rows in group_by(release_info_upsert(t), "genome_release").items()
        for row_no, row in enumerate(rows, 1)
    ]
