"""Naive structural variant parsing, sequential merging and pairwise comparison."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tests.naive.effects import SOURCES, components
from tests.naive.scans import (
    accepted_builds,
    coverage_scan,
    coverage_tracks,
    header_fields,
    pedigree_scan,
    transcript_scan,
)
from tests.naive.store import clinvar_import, hgmd_import
from tests.naive.values import (
    MAIN_CONTIG,
    RECORD_ALLELE,
    normalize_contig,
    cells,
    parse_float,
    get_element,
    group_by,
    parse_int,
    get_key,
    is_missing,
    parse_info,
    recode_genotype,
    overlap_length,
)

# Maps each breakend ALT pattern to the ALT template of its mate.
_BREAKEND_PATTERNS = {
    r"[A-Za-z]+\[([^\[\]]+):([0-9]+)\[": "]{}]N",
    r"[A-Za-z]+\]([^\[\]]+):([0-9]+)\]": "N]{}]",
    r"\]([^\[\]]+):([0-9]+)\][A-Za-z]+": "N[{}[",
    r"\[([^\[\]]+):([0-9]+)\[[A-Za-z]+": "[{}[N",
}
_SV_TERMS = (
    """transcript_ablation transcript_amplification exon_loss_variant exon_variant
    intron_variant upstream_gene_variant downstream_gene_variant""".split()
)


def _parse_breakend(alt):
    """Return the target contig, position and mate ALT template, or ``None`` if not a breakend."""
    for pattern, mate_template in _BREAKEND_PATTERNS.items():
        if match := re.fullmatch(pattern, alt):
            return match[1], int(match[2]), mate_template
    return None


def _detect_caller_and_version(header_lines, first_info):
    lines = list(map(header_fields, header_lines))
    declared = {f"{line['header_key']} {line['declared_id']}" for line in lines}

    def get_header_values(key, prefix=""):
        values = [
            line["header_value"] or "" for line in lines if line["header_key"] == key
        ]
        return [value for value in values if value.startswith(prefix)]

    def extract_after(texts, marker):
        return next(
            (text.split(marker, 1)[1] for text in texts if marker in text), "null"
        )

    if get_header_values("source", "MELTv") and "FILTER hDP" in declared:
        return "MELT", extract_after(get_header_values("source"), "MELTv")
    if sources := get_header_values("source", "GenerateSVCandidates"):
        return "MANTA", extract_after(sources, " ")
    if {"FILTER LowQual", "INFO CT", "INFO IMPRECISE"} <= declared:
        method = parse_info(first_info).get("SVMETHOD") or ""
        return (
            "DELLY2_SV",
            (
                method.removeprefix("EMBL.DELLYv")
                if method.startswith("EMBL.DELLYv")
                else "null"
            ),
        )
    if (
        get_header_values("DRAGENVersion")
        and get_header_values("DRAGENCommandLine")
        and "FILTER cnvBinSupportRatio" in declared
    ):
        return (
            "DRAGEN_CNV",
            extract_after(get_header_values("DRAGENVersion"), 'Version="').split('"')[
                0
            ],
        )
    if (
        get_header_values("source", "DRAGEN")
        and {"FILTER MinQUAL", "INFO MATEID"} <= declared
    ):
        return "DRAGEN_SV", extract_after(get_header_values("source", "DRAGEN"), " ")
    if {"FORMAT QSE", "FORMAT QSS"} <= declared:
        return "GATK_GCNV", "UNKNOWN"
    if {"FORMAT NDQ", "FORMAT DSCVR"} <= declared:
        return "XHMM", "2016_01_04.cc14e52"
    return "GENERIC", "UNKNOWN"


@cache
def caller_label(t):
    first_info_by_file = {
        record["file_id"]: record["info"]
        for record, _ in reversed(t.with_files("sv_records", "sv"))
    }
    rows = []
    for file_id, file in t.files("sv").items():
        caller, version = _detect_caller_and_version(
            file["header_lines"], first_info_by_file.get(file_id)
        )
        rows.append(
            dict(
                file_id=file_id,
                set_id=file["set_id"],
                caller=caller,
                label=f"{caller}v{version}",
            )
        )
    return rows


def caller_detect(t):
    return caller_label(t)


def _get_filter_verdict(record, accepted_file_ids):
    if record["file_id"] not in accepted_file_ids:
        return "wrong_build"
    if "LowQual" in (record["filters"] or "").split(";"):
        return "filtered"
    if is_missing(record["alt_alleles"]):
        return "no_alt"
    if not MAIN_CONTIG.fullmatch(record["chrom"]):
        return "contig"
    if parse_info(record["info"]).get("SVTYPE") == "BND":
        target = _parse_breakend(record["alt_alleles"].split(",")[0])
        if target is None:
            return "bad_breakend"
        if not MAIN_CONTIG.fullmatch(target[0]):
            return "target_contig"
    return "kept"


def sv_filter(t):
    accepted_file_ids = accepted_builds(t)
    return [
        record | dict(file=file, verdict=_get_filter_verdict(record, accepted_file_ids))
        for record, file in t.with_files("sv_records", "sv")
    ]


def _orientation(sv_type, alt):
    if sv_type == "BND":
        return "3to5" if "[" in alt else "5to3" if alt.startswith("]") else "3to3"
    return {"DEL": "3to5", "DUP": "5to3", "INV": "3to3"}.get(sv_type)


def _parse_loci(record, info, alt):
    """Return the SV type, end and second locus of an ALT, or ``None`` if it is rejected."""
    is_symbolic = alt.startswith("<") and alt.endswith(">")
    sv_type = alt[1:-1].split(":")[0] if is_symbolic else info.get("SVTYPE")
    if sv_type == "BND" and (target := _parse_breakend(alt)):
        return dict(
            sv_type=sv_type,
            end=record["pos"],
            chromosome2=normalize_contig(target[0]),
            pos2=target[1],
        )
    end = parse_int(info.get("END"), record["pos"] if sv_type == "INS" else -1)
    if sv_type in ("DEL", "DUP", "INV", "INS", "CNV") and end >= record["pos"]:
        return dict(
            sv_type=sv_type,
            end=end,
            chromosome2=normalize_contig(record["chrom"]),
            pos2=end,
        )
    return None


@cache
def sv_describe(t):
    labels = {row["file_id"]: row for row in caller_label(t)}
    rows = []
    for record in (record for record in sv_filter(t) if record["verdict"] == "kept"):
        file, info = record["file"], parse_info(record["info"])
        numeric_fields = {
            f"{locus}_ci_{side}": parse_int(get_element(info.get(key), index), 0)
            for locus, key in (("start", "CIPOS"), ("end", "CIEND"))
            for index, side in enumerate(("left", "right"))
        }
        for name in ("affected_carriers", "background_carriers", "unaffected_carriers"):
            numeric_fields[name] = parse_int(info.get(name.upper()), 0)
        for allele_no, alt in enumerate(record["alt_alleles"].split(","), 1):
            if loci := _parse_loci(record, info, alt):
                rows.append(
                    labels[file["file_id"]]
                    | dict(
                        line_no=record["line_no"],
                        allele_no=allele_no,
                        alt=alt,
                        is_mate=False,
                    )
                    | dict(
                        release=file["genome_release"],
                        case_id=file["case_id"],
                        file_rank=file["file_rank"],
                    )
                    | dict(
                        chromosome=normalize_contig(record["chrom"]),
                        start=record["pos"],
                        **loci,
                        **numeric_fields,
                    )
                    | dict(
                        pe_orientation=_orientation(loci["sv_type"], alt),
                        fields=info,
                        cells=cells(record, file),
                    )
                )
    return rows


def _build_mate(sv):
    alt = _parse_breakend(sv["alt"])[2].format(f"{sv['chromosome']}:{sv['start']}")
    mate = sv | dict(
        is_mate=True, alt=alt, end=sv["pos2"], pe_orientation=_orientation("BND", alt)
    )
    swaps = [("chromosome", "chromosome2"), ("start", "pos2")]
    for a, b in swaps + [
        (f"start_ci_{side}", f"end_ci_{side}") for side in ("left", "right")
    ]:
        mate[a], mate[b] = sv[b], sv[a]
    return mate


def bnd_mates(t):
    return sv_describe(t) + [
        _build_mate(sv)
        for sv in sv_describe(t)
        if (sv["sv_type"], sv["allele_no"]) == ("BND", 1)
        and (sv["fields"].get("SVMETHOD") or "").startswith("EMBL.DELLYv")
    ]


@cache
def sv_assign_ids(t):
    sort_columns = ("file_rank", "file_id", "line_no", "is_mate", "allele_no")
    return [
        sv | dict(sv_uuid=f"00000000-0000-0000-0000-{index:012x}")
        for svs in group_by(bnd_mates(t), "set_id").values()
        for index, sv in enumerate(
            sorted(svs, key=lambda sv: get_key(sv, sort_columns))
        )
    ]


def evidence(sv, cell):
    def get_int(key, index=None):
        return parse_int(
            cell.get(key) if index is None else get_element(cell.get(key), index), 0
        )

    manta_evidence = dict(
        pec=get_int("PR", 0) + get_int("PR", 1),
        pev=get_int("PR", 1),
        src=get_int("SR", 0) + get_int("SR", 1),
        srv=get_int("SR", 1),
    )
    evidence_by_caller = {
        "DELLY2_SV": dict(
            pec=get_int("DR") + get_int("DV"),
            pev=get_int("DV"),
            src=get_int("RR") + get_int("RV"),
            srv=get_int("RV"),
            cn=parse_int(cell.get("RDCN")),
        ),
        "MANTA": manta_evidence,
        "DRAGEN_SV": manta_evidence,
        "DRAGEN_CNV": dict(
            anc=parse_float(cell.get("SM"), 0.0),
            pc=get_int("BC"),
            pev=get_int("PE", 0) + get_int("PE", 1),
        ),
        "GATK_GCNV": dict(cn=get_int("CN"), pc=get_int("NP")),
        "XHMM": dict(anc=parse_float(cell.get("RD"), 0.0)),
        "MELT": dict(
            pec=parse_int(cell.get("DP"), -1), pev=get_int("AD", 0), src=0, srv=0
        ),
        "GENERIC": {},
    }
    ft = (
        []
        if is_missing(cell.get("FT")) or cell["FT"] == "PASS"
        else cell["FT"].split(";")
    )
    common_fields = dict(
        gt=recode_genotype(cell.get("GT"), sv["allele_no"]),
        ft=ft,
        gq=parse_int(cell.get("GQ")),
    )
    return (
        dict.fromkeys(["pec", "pev", "src", "srv", "cn", "anc", "pc"])
        | common_fields
        | evidence_by_caller[sv["caller"]]
    )


def sv_evidence(t):
    return [
        sv | evidence(sv, cell) | dict(sample_name=name)
        for sv in sv_describe(t)
        for name, cell in sv["cells"].items()
    ]


@cache
def sv_coverage(t):
    tracks = coverage_tracks(t)
    windows = group_by(coverage_scan(t), "set_id", "sample_name", "chrom")
    rows = []
    for sv in sv_describe(t):
        for name in (
            sv["cells"]
            if (sv["fields"].get("SVTYPE") or "").startswith(("CNV", "DEL", "DUP"))
            else ()
        ):
            weighted_windows = [
                (Fraction(overlap, w["end"] - w["start"] + 1), w)
                for w in windows[sv["set_id"], name, sv["chromosome"]]
                if (
                    overlap := overlap_length(
                        sv["start"], sv["end"], w["start"], w["end"]
                    )
                )
            ]
            total_weight = sum(weight for weight, _ in weighted_windows) or 1
            cv, mq = (
                sum(weight * Fraction(str(w[metric])) for weight, w in weighted_windows)
                / total_weight
                for metric in ("cv", "mq")
            )
            stats = dict(
                n_windows=len(weighted_windows),
                anc=float(cv),
                amq=math.floor(mq + Fraction(1, 2)),
            )
            rows.append(
                sv
                | dict(sample_name=name)
                | (stats if (sv["set_id"], name) in tracks else dict.fromkeys(stats))
            )
    return rows


def reciprocal_overlap(a, b):
    max_length = max(a["end"] - a["start"], b["end"] - b["start"]) + 1
    return overlap_length(a["start"], a["end"], b["start"], b["end"]) / max_length


def is_point(sv):
    return sv["sv_type"] in ("BND", "INS")


def merge_sequentially(svs, min_overlap=0.75, radius=50):
    """Merge the SVs of one set in a single pass."""

    def get_match_distance(a, b):
        if not is_point(a):
            return (
                -reciprocal_overlap(a, b)
                if reciprocal_overlap(a, b) >= min_overlap
                else None
            )
        distances = [abs(a["start"] - b["start"]), abs(a["pos2"] - b["pos2"])]
        return sum(distances) if max(distances) <= 2 * radius else None

    merged, survivors_by_key = [], defaultdict(list)
    for sv in sorted(
        svs,
        key=lambda sv: get_key(sv, ("file_rank", "file_id", "start", "end", "sv_uuid")),
    ):
        candidates = survivors_by_key[
            get_key(sv, ("chromosome", "sv_type", "chromosome2", "pe_orientation"))
        ]
        matches = [
            other for other in candidates if get_match_distance(other, sv) is not None
        ]
        survivor = min(
            matches,
            key=lambda m: (get_match_distance(m, sv), m["start"], m["pos2"]),
            default=sv,
        )
        candidates += [] if matches else [sv]
        merged.append(sv | dict(kept=not matches, survivor_uuid=survivor["sv_uuid"]))
    return merged


def accepted_sv_files(t):
    accepted_file_ids = accepted_builds(t)
    return group_by(
        [file for file in caller_label(t) if file["file_id"] in accepted_file_ids],
        "set_id",
    )


@cache
def merged_svs(t):
    files = accepted_sv_files(t)
    return [
        sv
        for key, svs in group_by(sv_assign_ids(t), "set_id").items()
        for batch in ([svs] if len(files[key]) > 1 else [[sv] for sv in svs])
        for sv in merge_sequentially(batch)
    ]


@cache
def stream_sv_merge(t):
    """Return one surviving SV per merged event, with the event's ``members`` in merge order."""
    events = group_by(merged_svs(t), "set_id", "survivor_uuid").values()
    return [
        members[0] | dict(members=members, n_absorbed=len(members) - 1)
        for members in events
    ]


def sv_merge_overlap(t):
    return [sv for sv in merged_svs(t) if not is_point(sv)]


def sv_merge_breakends(t):
    return [sv for sv in merged_svs(t) if is_point(sv)]


def _most_severe_term(sv, tx):
    spans_transcript = sv["start"] <= tx["tx_start"] and tx["tx_end"] <= sv["end"]
    overlaps_exon = any(
        overlap_length(sv["start"], sv["end"], *exon) for exon in tx["exons"]
    )
    term_conditions = [
        spans_transcript and sv["sv_type"] == "DEL",
        spans_transcript and sv["sv_type"] == "DUP",
        overlaps_exon and sv["sv_type"] == "DEL",
        overlaps_exon,
        overlap_length(sv["start"], sv["end"], tx["tx_start"], tx["tx_end"]) > 0,
        (
            sv["end"] < tx["tx_start"]
            if tx["strand"] == "+"
            else sv["start"] > tx["tx_end"]
        ),
        True,
    ]
    return _SV_TERMS[term_conditions.index(True)]


@cache
def sv_effects(t):
    transcripts = group_by(transcript_scan(t), "release", "chrom")
    return [
        {
            name: tx[name]
            for name in ("gene_source", "accession", "gene_id", "alt_gene_id", "coding")
        }
        | {name: sv[name] for name in ("case_id", "set_id", "sv_uuid", "kept")}
        | dict(
            sv=sv,
            effects=[
                _most_severe_term(sv, tx),
                f"{'' if tx['coding'] else 'non_'}coding_transcript_variant",
            ],
        )
        for sv in merged_svs(t)
        for tx in transcripts[sv["release"], sv["chromosome"]]
        if overlap_length(
            sv["start"], sv["end"], tx["tx_start"] - 5000, tx["tx_end"] + 5000
        )
    ]


def annotate_sv_feature_effects(t):
    rows = []
    for hits in group_by(
        [hit for hit in sv_effects(t) if hit["kept"]], "set_id", "sv_uuid"
    ).values():
        best_hits = {source: {} for source in SOURCES}
        for hit in sorted(
            hits, key=lambda hit: (_SV_TERMS.index(hit["effects"][0]), hit["accession"])
        ):
            use_xref = hit["gene_source"] == "refseq" and hit["alt_gene_id"] is not None
            best_hits[hit["gene_source"]].setdefault(
                hit["alt_gene_id" if use_xref else "gene_id"], hit
            )
        gene_keys = set(best_hits["refseq"]) | set(best_hits["ensembl"])
        for single_gene_source, other_source in (SOURCES, SOURCES[::-1]):
            if len(best_hits[single_gene_source]) == 1 and best_hits[other_source]:
                gene_keys = set(best_hits[other_source])
                (best_hits[single_gene_source][min(gene_keys)],) = best_hits[
                    single_gene_source
                ].values()
                break
        for gene_key in gene_keys:
            row = hits[0] | dict(gene_key=gene_key)
            for source in SOURCES:
                hit = best_hits[source].get(
                    gene_key,
                    dict(gene_id=None, accession=None, coding=False, effects=[]),
                )
                row[f"{source}_gene_id"], row[f"{source}_transcript_id"] = (
                    hit["gene_id"],
                    hit["accession"],
                )
                row[f"{source}_transcript_coding"], row[f"{source}_effect"] = (
                    hit["coding"],
                    hit["effects"],
                )
            rows.append(row)
    return rows


def sv_caller_concordance(t):
    files = accepted_sv_files(t)
    called_counts = Counter()
    confirmed_counts = Counter()
    for sv in stream_sv_merge(t):
        callers = {member["caller"] for member in sv["members"]}
        for a in callers:
            for b in {file["caller"] for file in files[(sv["set_id"],)]} - {a}:
                called_counts[a, b, sv["sv_type"]] += 1
                confirmed_counts[a, b, sv["sv_type"]] += b in callers
    return [
        dict(
            zip(("caller_a", "caller_b", "sv_type"), key),
            n_called=n_called,
            n_confirmed=confirmed_counts[key],
            confirmed_share=confirmed_counts[key] / n_called,
        )
        for key, n_called in called_counts.items()
    ]


def count_other_cases(svs, min_overlap=0.75):
    return [
        sv
        | dict(
            n_other_cases=len(
                {
                    other["case_id"]
                    for other in group
                    if reciprocal_overlap(sv, other) >= min_overlap
                }
            )
            - 1
        )
        for group in group_by(svs, "release", "chromosome", "sv_type").values()
        for sv in group
    ]


def sv_background_carriers(t):
    return count_other_cases(
        [sv for sv in sv_merge_overlap(t) if sv["kept"] and sv["case_id"] is not None]
    )


def cluster_svs(svs, min_overlap=0.75):
    rows = []
    for group in group_by(svs, "release", "chromosome", "sv_type").values():
        nodes = range(len(group))
        edges = [
            (i, j)
            for i, j in combinations(nodes, 2)
            if reciprocal_overlap(group[i], group[j]) >= min_overlap
        ]
        for component in components(nodes, edges):
            members = [group[i] for i in component]
            rows.append(
                min(members, key=lambda sv: get_key(sv, RECORD_ALLELE))
                | dict(
                    start=min(sv["start"] for sv in members),
                    end=max(sv["end"] for sv in members),
                )
                | dict(
                    n_calls=len(members), n_sets=len({sv["set_id"] for sv in members})
                )
            )
    return rows


def sv_cohort_clusters(t):
    return cluster_svs([sv for sv in sv_describe(t) if not is_point(sv)])


def sv_clinical_overlap(t):
    clinvar, hgmd = (
        group_by(rows, "release", "chrom")
        for rows in (clinvar_import(t), hgmd_import(t))
    )

    def count_contained(sv, entries, start_offset):
        span = range(sv["start"], sv["end"] + 1)
        return sum(
            entry["start"] + start_offset in span and entry["end"] in span
            for entry in entries[sv["release"], sv["chromosome"]]
        )

    return [
        sv
        | dict(
            n_clinvar=count_contained(sv, clinvar, 0),
            n_hgmd=count_contained(sv, hgmd, 1),
        )
        for sv in sv_describe(t)
        if sv["sv_type"] in ("DEL", "DUP", "CNV")
    ]


def gene_coverage_report(t):
    genes_by_position = defaultdict(set)
    exon_base_counts = Counter()
    for tx in (tx for tx in transcript_scan(t) if tx["gene_source"] == "ensembl"):
        for position in tx["positions"]:
            genes_by_position[tx["release"], tx["chrom"], position].add(tx["gene_id"])
    for (release, _, _), genes in genes_by_position.items():
        exon_base_counts.update((release, gene) for gene in genes)

    depths_by_sample_gene = defaultdict(dict)
    for w in coverage_scan(t):
        for position in range(w["start"], w["end"] + 1):
            for gene in genes_by_position.get((w["release"], w["chrom"], position), ()):
                max_depths = depths_by_sample_gene[
                    w["set_id"], w["sample_name"], w["release"], gene
                ]
                max_depths[w["chrom"], position] = max(
                    w["cv"], max_depths.get((w["chrom"], position), -math.inf)
                )
    return [
        dict(
            set_id=set_id,
            sample_name=name,
            gene_id=gene,
            n_exon_bases=exon_base_counts[release, gene],
        )
        | dict(
            n_measured=len(depths),
            n_low=sum(cv < 0.7 for cv in depths.values()),
            mean_cv=sum(depths.values()) / len(depths),
        )
        for (set_id, name, release, gene), depths in depths_by_sample_gene.items()
    ]


def sv_trio_inheritance(t):
    families = group_by(pedigree_scan(t), "set_id")
    transcripts = group_by(transcript_scan(t), "release", "chrom", "gene_source")
    origins = {
        ("carries", "carries"): "both",
        ("carries", "clear"): "paternal",
        ("clear", "carries"): "maternal",
        ("clear", "clear"): "de_novo",
    }

    def get_genotypes(sv, name):
        return [
            evidence(call, call["cells"][name])["gt"]
            for call in sv["members"]
            if name in call["cells"]
        ]

    def get_carrier_status(sv, name):
        if any("1" in gt for gt in get_genotypes(sv, name)):
            return "carries"
        return "clear" if any("." not in gt for gt in get_genotypes(sv, name)) else None

    return [
        sv
        | dict(
            sample_name=child, n_calls=sum("1" in gt for gt in get_genotypes(sv, child))
        )
        | dict(
            origin=origins.get(
                (get_carrier_status(sv, father), get_carrier_status(sv, mother)),
                "unknown",
            )
        )
        | dict(
            gene_ids=sorted(
                {
                    tx["gene_id"]
                    for tx in transcripts[sv["release"], sv["chromosome"], "ensembl"]
                    if any(
                        overlap_length(sv["start"], sv["end"], *exon)
                        for exon in tx["exons"]
                    )
                }
            )
        )
        for sv in stream_sv_merge(t)
        for child, father, mother in (
            get_key(person, ("sample_name", "father", "mother"))
            for person in families[(sv["set_id"],)]
        )
        if len({child, father, mother} - {None}) == 3
        and get_carrier_status(sv, child) == "carries"
    ]
