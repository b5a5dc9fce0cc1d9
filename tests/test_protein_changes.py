"""Tests for HGVS protein descriptions of insertions, deletions and multi-nucleotide variants."""

import re
from collections import Counter

import pytest

from locusflow.operators.effects import predict_effects
from locusflow.operators.hgvs import with_hgvs_p
from locusflow.operators.normalize import normalize_alleles
from locusflow.runtime.frames import create_local_dataframe
from tests.gene_example import SEQUENCE, build_example_assembly, mirror_span
from tests.naive import alleles as naive_alleles
from tests.naive.effects import affected_bases, translate_codon, coding_effects
from tests.naive.scans import transcript_scan
from tests.naive.values import RECORD_ALLELE, index_by, get_key, reverse_complement

# Expected HGVS description (plus optional note) -> (start, end, new bases) in the example gene.
EXAMPLES = {
    "p.K2del": (19, 22, "G"),
    "p.A4del": (22, 25, "A"),
    "p.G5_C6del": (28, 34, "C"),
    "p.A4dup": (22, 22, "AGCA"),
    "p.G5_C6dup": (34, 34, "TGGTTGT"),
    "p.K2_A3insQS": (22, 22, "ACAGTCT"),
    "p.C6delinsHV": (32, 34, "CACGTC"),
    "p.K2_A3delinsT": (20, 23, "A"),
    "p.K2_A3delinsNS": (22, 23, "TT"),
    "p.G5F": (29, 30, "TT"),
    "p.C6*": (33, 34, "AA"),
    "p.G5delinsH*": (28, 28, "CCATTAG"),
    "p.G5Vfs*6": (28, 29, "C"),
    "p.G5Rfs*?": (28, 28, "CC"),
    "p.*16Qext*3": (122, 124, "CAG"),
    "p.0?": (17, 19, "A"),
    "p.0? from before the start": (15, 18, "G"),
    "p.K2Q with its start codon rewritten": (16, 20, "GATGC"),
    "p.K2Q behind a longer leader": (16, 20, "GGATGC"),
    "p.K2Pfs*? with its start codon rewritten": (16, 20, "GATGCC"),
    "p.= behind another leader": (15, 19, "TTTATG"),
    "p.L9Pfs*? before a donor": (40, 40, "TC"),
    "p.L9Tfs*? behind an acceptor": (70, 70, "GA"),
    "p.=": (71, 73, "TTA"),
    "p.? across a splice site": (38, 43, "T"),
    "p.? with no stop codon left": (118, 133, "T"),
}

_HGVS_PROTEIN_PATTERN = re.compile(
    r"p\.([A-Z*])(\d+)(?:_([A-Z*])(\d+))?(delins|del|dup|ins)?([A-Z*]*)(?:(fs|ext)\*(\d+|\?))?"
)


@pytest.fixture(scope="module")
def described(spark):
    rows = []
    for name, (start, end, alt) in EXAMPLES.items():
        ref = SEQUENCE[start - 1 : end]
        rows.append((name, "GRCh37", "1", start, ref, alt))
        rows.append(
            (
                name,
                "GRCh37",
                "2",
                mirror_span(start, end)[0],
                *map(reverse_complement, (ref, alt)),
            )
        )
    schema = (
        "name string, release string, chrom string, pos bigint, reference string, "
        "alternative string"
    )
    assembly = build_example_assembly(spark)
    alleles_df = normalize_alleles(
        create_local_dataframe(spark, rows, schema), assembly.genome
    )
    effects_df = with_hgvs_p(predict_effects(alleles_df, assembly.transcripts))
    return {
        (row.name, row.accession): row.hgvs_p
        for row in effects_df.select("name", "accession", "hgvs_p").collect()
    }


@pytest.mark.parametrize("strand", ["plus", "minus"])
@pytest.mark.parametrize("description", EXAMPLES)
def test_hgvs_p_matches_expected_description(described, description, strand):
    assert described[description, strand] == description.split()[0]


def translate_bases(bases, chrom):
    return "".join(
        translate_codon(bases[i : i + 3], chrom) or "X"
        for i in range(0, len(bases) - 2, 3)
    )


def truncate_after_next_stop(residues, position):
    """Truncate the protein after the first stop at or after the 1-based ``position``.

    Earlier stop codons are read through, as the transcript's annotation implies.
    """
    return residues[: position - 1] + "".join(
        residues[position - 1 :].partition("*")[:2]
    )


def translate_ref_and_alt(allele, tx):
    """Return the reference and alternate proteins, or None if the allele is not within one exon."""
    low = affected_bases(allele)[0]
    high = affected_bases(allele)[-1]
    has_anchor_base = allele["reference"][0] == allele["alternative"][0]
    is_insertion = has_anchor_base and len(allele["reference"]) == 1
    if not any(
        start - is_insertion <= low and high <= end + is_insertion
        for start, end in tx["exons"]
    ):
        return None
    orient = reverse_complement if tx["strand"] == "-" else str
    bases = {
        position: orient(tx["base_at"][position])
        for position in sorted(tx["positions"])
    }
    ref_seq = orient("".join(bases.values()))
    alt_seq = orient(
        "".join(base for p, base in bases.items() if p < low + is_insertion)
        + allele["alternative"][has_anchor_base:]
        + "".join(base for p, base in bases.items() if p > high - is_insertion)
    )
    ref_start = alt_start = tx["positions"].index(tx["cds"][0])
    if (high > tx["cds"][0]) if tx["strand"] == "-" else (low < tx["cds"][0]):
        shifted_start = max(ref_start + len(alt_seq) - len(ref_seq), 0)
        alt_start = (
            shifted_start
            if alt_seq[shifted_start:].startswith(ref_seq[ref_start : ref_start + 3])
            else ref_start
        )
    return translate_bases(ref_seq[ref_start:], tx["chrom"]), translate_bases(
        alt_seq[alt_start:], tx["chrom"]
    )


def assert_describes_protein_change(description, ref_protein, alt_protein):
    (
        first_residue,
        start,
        last_residue,
        end,
        edit_type,
        inserted,
        suffix,
        stop_distance,
    ) = _HGVS_PROTEIN_PATTERN.fullmatch(description).groups()
    start, end = int(start), int(end or start)
    alt_protein = truncate_after_next_stop(
        alt_protein,
        end + 1 if edit_type == "dup" else end if edit_type == "ins" else start,
    )
    assert (ref_protein[start - 1], ref_protein[end - 1]) == (
        first_residue,
        last_residue or first_residue,
    )
    if suffix:
        assert (
            alt_protein.startswith(ref_protein[: start - 1] + inserted)
            and inserted != first_residue
        )
        expected_distance = (
            str(len(alt_protein) - start + (suffix == "fs"))
            if alt_protein.endswith("*")
            else "?"
        )
        assert stop_distance == expected_distance
    else:
        replacements = {
            "dup": ref_protein[start - 1 : end] * 2,
            "ins": first_residue + inserted + (last_residue or ""),
        }
        edited = (
            ref_protein[: start - 1]
            + replacements.get(edit_type, inserted)
            + ref_protein[end:]
        )
        assert edited == alt_protein or (
            edited.startswith(alt_protein) and alt_protein.endswith("*")
        )
    return suffix or edit_type


def test_applying_hgvs_p_yields_alternate_protein(results, tables):
    alleles = index_by(naive_alleles.normalize_alleles(tables), *RECORD_ALLELE)
    transcripts = index_by(
        transcript_scan(tables), "release", "gene_source", "accession"
    )
    rows = results["hgvs_protein_indels"].to_pylist()

    def is_indel_or_mnv(row):
        allele = alleles[get_key(row, RECORD_ALLELE)]
        return (
            allele["var_type"] != "snv" and allele["reference"] != allele["alternative"]
        )

    key_columns = (*RECORD_ALLELE, "gene_source", "accession", "effect", "hgvs_c")
    assert Counter(get_key(row, key_columns) for row in rows) == Counter(
        get_key(row, key_columns)
        for row in filter(is_indel_or_mnv, coding_effects(tables))
    )

    edit_types = set()
    for row in rows:
        allele = alleles[get_key(row, RECORD_ALLELE)]
        tx = transcripts[allele["release"], row["gene_source"], row["accession"]]
        if (proteins := translate_ref_and_alt(allele, tx)) is None:
            assert row["hgvs_p"] in ("p.?", "p.0?")
            continue
        ref_protein, alt_protein = (
            truncate_after_next_stop(protein, 1) for protein in proteins
        )
        if row["hgvs_p"] == "p.=":
            assert ref_protein == alt_protein
        elif row["hgvs_p"] == "p.0?":
            assert ref_protein[:1] != alt_protein[:1]
        elif row["hgvs_p"] == "p.?":
            truncated = (
                truncate_after_next_stop(protein, len(tx["cds"]) // 3)
                for protein in proteins
            )
            assert any(
                "X" in protein or not protein.endswith("*") for protein in truncated
            )
        else:
            edit_types.add(assert_describes_protein_change(row["hgvs_p"], *proteins))
    assert {"fs", "del", "delins"} <= edit_types
