"""Naive reference implementation of small variant effect prediction, evaluated per base."""

from functools import cache
from itertools import pairwise

from tests.naive.alleles import normalize_alleles
from tests.naive.scans import transcript_scan
from tests.naive.values import (
    ALLELE,
    RECORD_ALLELE,
    group_by,
    get_key,
    reverse_complement,
    overlap_length,
)

SOURCES = ("refseq", "ensembl")
SEVERITY = """frameshift_variant stop_gained stop_lost start_lost splice_acceptor_variant
    splice_donor_variant missense_variant inframe_insertion inframe_deletion splice_region_variant
    synonymous_variant coding_sequence_variant coding_transcript_intron_variant
    5_prime_UTR_exon_variant 3_prime_UTR_exon_variant 5_prime_UTR_intron_variant
    3_prime_UTR_intron_variant non_coding_transcript_exon_variant
    non_coding_transcript_intron_variant upstream_gene_variant downstream_gene_variant""".split()

# The standard genetic code by amino acid, followed by the vertebrate mitochondrial overrides.
_CODONS_BY_AMINO_ACID = """
    A:GCT,GCC,GCA,GCG C:TGT,TGC D:GAT,GAC E:GAA,GAG F:TTT,TTC G:GGT,GGC,GGA,GGG H:CAT,CAC
    I:ATT,ATC,ATA K:AAA,AAG L:TTA,TTG,CTT,CTC,CTA,CTG M:ATG N:AAT,AAC P:CCT,CCC,CCA,CCG Q:CAA,CAG
    R:CGT,CGC,CGA,CGG,AGA,AGG S:TCT,TCC,TCA,TCG,AGT,AGC T:ACT,ACC,ACA,ACG V:GTT,GTC,GTA,GTG W:TGG
    Y:TAT,TAC *:TAA,TAG,TGA"""
_STANDARD_CODON_TABLE = {
    codon: entry[0]
    for entry in _CODONS_BY_AMINO_ACID.split()
    for codon in entry[2:].split(",")
}
_MITOCHONDRIAL_CODON_TABLE = _STANDARD_CODON_TABLE | {
    "AGA": "*",
    "AGG": "*",
    "ATA": "M",
    "TGA": "W",
}


def translate_codon(codon, chrom):
    """Return the codon's amino acid, or ``None`` if the codon is incomplete or contains an N."""
    return (_MITOCHONDRIAL_CODON_TABLE if chrom == "MT" else _STANDARD_CODON_TABLE).get(
        codon
    )


def affected_bases(allele):
    has_anchor_base = allele["reference"][0] == allele["alternative"][0]
    return list(range(allele["start"] + has_anchor_base, allele["end"] + 1)) or [
        allele["start"],
        allele["start"] + 1,
    ]


def _compare_to_span(position, start, end, strand):
    """Return -1, 0 or 1 for a position upstream of, inside or downstream of a stranded span."""
    side = (position > end) - (position < start)
    return -side if strand == "-" else side


def _introns(tx):
    return [(a[1] + 1, b[0] - 1) for a, b in pairwise(tx["exons"]) if a[1] + 1 < b[0]]


def _effect_terms_at(position, tx):
    if side := _compare_to_span(position, tx["tx_start"], tx["tx_end"], tx["strand"]):
        return {"upstream_gene_variant" if side < 0 else "downstream_gene_variant"}
    feature = "exon" if position in tx["base_at"] else "intron"
    if not tx["coding"]:
        terms = {f"non_coding_transcript_{feature}_variant"}
    elif side := _compare_to_span(
        position, tx["cds_start"], tx["cds_end"], tx["strand"]
    ):
        terms = {f"{5 if side < 0 else 3}_prime_UTR_{feature}_variant"}
    else:
        terms = {
            (
                "coding_sequence_variant"
                if feature == "exon"
                else "coding_transcript_intron_variant"
            )
        }
    for start, end in _introns(tx):
        if start <= position <= end:
            offsets = [position - start + 1, end - position + 1]
            donor_offset, acceptor_offset = (
                offsets[::-1] if tx["strand"] == "-" else offsets
            )
            terms |= {"splice_donor_variant"} if donor_offset <= 2 else set()
            terms |= {"splice_acceptor_variant"} if acceptor_offset <= 2 else set()
            terms |= (
                {"splice_region_variant"}
                if any(3 <= n <= 8 for n in offsets)
                else set()
            )
        elif any(
            exon_start <= position <= exon_end
            and (
                exon_end + 1 == start <= position + 3
                or position - 3 <= end == exon_start - 1
            )
            for exon_start, exon_end in tx["exons"]
        ):
            terms.add("splice_region_variant")
    return terms


def _coding_effect(allele, tx):
    """Return the coding effect and affected codons as (number, ref amino acid, alt amino acid)."""
    length_delta = len(allele["alternative"]) - len(allele["reference"])
    if length_delta:
        return (
            (
                "frameshift_variant"
                if length_delta % 3
                else "inframe_insertion" if length_delta > 0 else "inframe_deletion"
            ),
            [],
        )
    alt_bases = {
        position: reverse_complement(base) if tx["strand"] == "-" else base
        for position, base in enumerate(allele["alternative"], allele["start"])
    }
    codons = []
    for index in sorted(
        {i // 3 for i, position in enumerate(tx["cds"]) if position in alt_bases}
    ):
        positions = tx["cds"][3 * index : 3 * index + 3]
        ref_codon = "".join(tx["base_at"][p] for p in positions)
        alt_codon = "".join(alt_bases.get(p, tx["base_at"][p]) for p in positions)
        codons.append(
            (
                index + 1,
                translate_codon(ref_codon, tx["chrom"]),
                translate_codon(alt_codon, tx["chrom"]),
            )
        )
    rules = {
        "coding_sequence_variant": lambda codon_no, ref_aa, alt_aa: None
        in (ref_aa, alt_aa),
        "start_lost": lambda codon_no, ref_aa, alt_aa: codon_no == 1
        and ref_aa != alt_aa,
        "stop_gained": lambda codon_no, ref_aa, alt_aa: alt_aa == "*" != ref_aa,
        "stop_lost": lambda codon_no, ref_aa, alt_aa: ref_aa == "*" != alt_aa,
        "missense_variant": lambda codon_no, ref_aa, alt_aa: ref_aa != alt_aa,
    }
    matches = (
        effect
        for effect, rule in rules.items()
        if any(rule(*codon) for codon in codons)
    )
    return next(matches, "synonymous_variant"), codons


def _format_hgvs_position(position, tx):
    if position not in tx["base_at"]:
        direction = -1 if tx["strand"] == "-" else 1
        offsets = [
            (position - boundary) * direction
            for exon in tx["exons"]
            for boundary in exon
        ]
        offset = min(offsets, key=lambda offset: (abs(offset), -offset))
        return f"{_format_hgvs_position(position - offset * direction, tx)}{offset:+d}"
    if not tx["coding"]:
        return str(tx["positions"].index(position) + 1)
    cds_span = (tx["cds_start"], tx["cds_end"], tx["strand"])
    side = _compare_to_span(position, *cds_span)
    region_positions = [
        p for p in tx["positions"] if _compare_to_span(p, *cds_span) == side
    ]
    index = region_positions.index(position)
    return {
        -1: str(index - len(region_positions)),
        0: str(index + 1),
        1: f"*{index + 1}",
    }[side]


def _hgvs_c(allele, tx):
    ref, alt, positions = (
        allele["reference"],
        allele["alternative"],
        affected_bases(allele),
    )
    if ref == alt or positions[0] < tx["tx_start"] or positions[-1] > tx["tx_end"]:
        return None
    if ref[0] == alt[0]:
        ref, alt = ref[1:], alt[1:]
    if tx["strand"] == "-":
        ref, alt, positions = (
            reverse_complement(ref),
            reverse_complement(alt),
            positions[::-1],
        )
    location = "_".join(
        _format_hgvs_position(p, tx)
        for p in dict.fromkeys([positions[0], positions[-1]])
    )
    edit_type = (
        f"{ref}>"
        if allele["var_type"] == "snv"
        else "del" if not alt else "delins" if ref else "ins"
    )
    return f"{'c' if tx['coding'] else 'n'}.{location}{edit_type}{alt}"


def _hgvs_p(allele, tx, regions, effect, codons):
    position = allele["start"]
    if not tx["coding"] or not tx["tx_start"] <= position <= tx["tx_end"]:
        return None
    if effect is None:
        return (
            "p.?"
            if position not in tx["base_at"]
            and any("splice" in term for term in regions)
            else "p.="
        )
    ((codon_no, ref_aa, alt_aa),) = codons
    overrides = {
        "start_lost": "p.0?",
        "synonymous_variant": "p.=",
        "coding_sequence_variant": "p.?",
    }
    return overrides.get(
        effect,
        f"p.{ref_aa}{codon_no}{alt_aa}{'ext*?' if effect == 'stop_lost' else ''}",
    )


def _annotate_transcript_hit(allele, tx):
    start, end = allele["start"], allele["end"]
    regions = set().union(
        *(_effect_terms_at(position, tx) for position in affected_bases(allele))
    )
    effect, codons = (
        _coding_effect(allele, tx)
        if "coding_sequence_variant" in regions
        else (None, [])
    )
    terms = sorted(
        {effect if term == "coding_sequence_variant" else term for term in regions},
        key=SEVERITY.index,
    )
    changed_snv = (
        allele["var_type"] == "snv" and allele["reference"] != allele["alternative"]
    )
    return {
        name: tx[name]
        for name in ("gene_source", "accession", "gene_id", "alt_gene_id", "coding")
    } | dict(
        inside=overlap_length(start, end, tx["tx_start"], tx["tx_end"]) > 0,
        exon_dist=min(
            max(0, exon_start - end, start - exon_end)
            for exon_start, exon_end in tx["exons"]
        ),
        regions=sorted(regions),
        effect=effect,
        effects=terms,
        severity=SEVERITY.index(terms[0]) + 1,
        hgvs_c=_hgvs_c(allele, tx),
        changed_snv=changed_snv,
        hgvs_p=_hgvs_p(allele, tx, regions, effect, codons) if changed_snv else None,
    )


def _hit_sort_key(hit):
    return hit["severity"], hit["exon_dist"], hit["accession"]


def _pair_hits_by_gene(hits, nearest):
    rows, seen = [], set()
    for gene_key in sorted(
        {hit[name] for hit in hits for name in ("gene_id", "alt_gene_id")} - {None}
    ):
        if gene_key in seen:
            continue
        row = dict(gene_key=gene_key)
        for source in SOURCES:
            source_hits = [hit for hit in hits if hit["gene_source"] == source]
            matches = [h for h in source_hits if h["gene_id"] == gene_key] or [
                h for h in source_hits if h["alt_gene_id"] == gene_key
            ]
            row[source] = min(matches, key=_hit_sort_key, default=None)
            seen |= (
                {row[source]["gene_id"], row[source]["alt_gene_id"]}
                if matches
                else set()
            )
        rows.append(row)
    if nearest:
        rows.append(
            dict.fromkeys(SOURCES)
            | {h["gene_source"]: h for h in nearest}
            | dict(gene_key="__intergenic__")
        )
    return rows or [dict.fromkeys(SOURCES) | dict(gene_key="__none__")]


def _gene_columns(row):
    column_map = dict(
        gene_id="gene_id",
        transcript_id="accession",
        transcript_coding="coding",
        effect="effects",
    )
    column_map |= dict(hgvs_c="hgvs_c", hgvs_p="hgvs_p", exon_dist="exon_dist")
    defaults = {"effects": []} if any(row[source] for source in SOURCES) else {}
    return dict(gene_key=row["gene_key"]) | {
        f"{source}_{column}": (row[source] or defaults).get(field)
        for source in SOURCES
        for column, field in column_map.items()
    }


def _analyse_allele(allele, transcripts):
    def distance(tx):
        return max(tx["tx_start"] - allele["end"], allele["start"] - tx["tx_end"])

    hits = [
        _annotate_transcript_hit(allele, tx)
        for tx in transcripts
        if distance(tx) <= 5000
    ]
    most_severe_hits = [
        min(group, key=_hit_sort_key)
        for group in group_by(hits, "gene_source", "gene_id").values()
    ]
    nearest_transcripts = [
        min(group, key=lambda tx: (distance(tx), tx["accession"]))
        for group in group_by(transcripts, "gene_source").values()
    ]
    intergenic_hits = [
        {name: tx[name] for name in ("gene_source", "accession", "gene_id", "coding")}
        | dict(exon_dist=distance(tx), effects=["intergenic_variant"])
        for tx in nearest_transcripts
        if distance(tx) > 5000
    ]
    return dict(
        pairs=hits,
        worst=most_severe_hits,
        nearest=intergenic_hits,
        genes=list(
            map(_gene_columns, _pair_hits_by_gene(most_severe_hits, intergenic_hits))
        ),
    )


@cache
def analyses(t):
    """Map each distinct allele to its ``pairs``, ``worst``, ``nearest`` and ``genes`` rows."""
    transcripts = group_by(transcript_scan(t), "release", "chrom")
    alleles = group_by(normalize_alleles(t), *ALLELE)
    return {
        key: _analyse_allele(rows[0], transcripts[key[:2]])
        for key, rows in alleles.items()
    }


def _findings_per_record(t, part):
    return [
        {name: row[name] for name in RECORD_ALLELE} | annotation
        for row in normalize_alleles(t)
        for annotation in analyses(t)[get_key(row, ALLELE)][part]
    ]


def transcript_overlap_join(t):
    return _findings_per_record(t, "pairs")


def nearest_transcript_join(t):
    return _findings_per_record(t, "nearest")


def region_effects(t):
    return [
        row | dict(effects=row["regions"]) for row in _findings_per_record(t, "pairs")
    ]


def coding_effects(t):
    return [row for row in _findings_per_record(t, "pairs") if row["effect"]]


def hgvs_cdna(t):
    return _findings_per_record(t, "pairs")


def hgvs_protein(t):
    return [row for row in _findings_per_record(t, "pairs") if row["changed_snv"]]


def worst_effect_per_gene(t):
    return _findings_per_record(t, "worst")


def gene_pairing(t):
    return _findings_per_record(t, "genes")


def components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def gene_xref_groups(t):
    rows = []
    for (release,), exons in group_by(
        t.rows("transcript_exons"), "genome_release"
    ).items():
        genes = {row["gene_id"] for row in exons}
        edges = {
            (row["gene_id"], row["alt_gene_id"])
            for row in exons
            if row["alt_gene_id"] is not None
        }
        rows += [
            dict(
                release=release,
                gene_id=gene,
                group_id=min(group),
                group_size=len(group),
            )
            | dict(has_transcripts=gene in genes, ambiguous=len(group) > 2)
            for group in components(
                genes | {alt_gene_id for _, alt_gene_id in edges}, edges
            )
            for gene in group
        ]
    return rows
