"""Helpers for loading input tables as lists of dicts and parsing their values."""

import math
import re
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

MAIN_CONTIG = re.compile(r"(chr)?([0-9]+|X|Y|M|MT)")
AUTOSOMES = [str(number) for number in range(1, 23)]
PAR = {
    "GRCh37": [(10001, 2781479), (155701383, 156030895)],
    "GRCh38": [(60001, 2699520), (154931044, 155260560)],
}
RECORD_ALLELE = ("file_id", "line_no", "allele_no")
ALLELE = ("release", "chrom", "start", "reference", "alternative")


class Tables:
    """Cached reader for the Parquet tables in a folder."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    def files(self, *kinds):
        return {f["file_id"]: f for f in self.rows("input_files") if f["kind"] in kinds}

    def with_files(self, table_name, *kinds):
        """Join rows to their file metadata and return ``(row, file)`` pairs in input order."""
        files = self.files(*kinds)
        pairs = [
            (row, files[row["file_id"]])
            for row in self.rows(table_name)
            if row["file_id"] in files
        ]
        return sorted(
            pairs, key=lambda p: (p[1]["file_rank"], p[1]["file_id"], p[0]["line_no"])
        )


def get_key(row, columns):
    return tuple(row[column] for column in columns)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, columns)].append(row)
    return groups


def index_by(rows, *columns):
    return {get_key(row, columns): row for row in rows}


def is_missing(text):
    return text in (None, "", ".")


def parse_int(text, default=None):
    return int(text) if text and re.fullmatch(r"[+-]?[0-9]+", text) else default


def parse_float(text, default=None):
    if text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else default
    return default


def get_element(text, index):
    values = (text or "").split(",")
    return values[index] if index < len(values) else None


def normalize_contig(contig):
    name = contig.removeprefix("chr")
    return "MT" if name == "M" else name


def contig_number(contig):
    names = [*AUTOSOMES, "X", "Y", "MT"]
    return names.index(contig) + 1 if contig in names else None


def is_bases(text):
    return bool(re.fullmatch("[ACGTNacgtn]+", text))


def reverse_complement(bases):
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def parse_info(text):
    entries = (
        []
        if is_missing(text)
        else [entry.partition("=") for entry in text.split(";") if entry]
    )
    return {key: value if separator else None for key, separator, value in entries}


def sample_names(file):
    line = next(
        (line for line in file["header_lines"] if line.startswith("#CHROM")), ""
    )
    return list(dict.fromkeys(line.split("\t")[9:]))


def cells(record, file):
    """Return a dict of FORMAT keys and values for each sample name."""
    keys = [] if is_missing(record["format_keys"]) else record["format_keys"].split(":")
    raw_cells = dict(enumerate(record["samples"] or []))
    return {
        name: dict(zip(keys, (raw_cells.get(index) or "").split(":")))
        for index, name in enumerate(sample_names(file))
    }


def recode_genotype(gt, allele_no):
    alleles = [
        str(int(int(allele) == allele_no)) if re.fullmatch("[0-9]+", allele) else "."
        for allele in re.split("[/|]", gt or "")
    ]
    return "|".join(alleles) if "|" in (gt or "") else "/".join(sorted(alleles))


def is_non_par_x(release, chrom, position):
    return chrom == "X" and not any(
        start <= position <= end for start, end in PAR[release]
    )


def zygosity(gt, hemizygous):
    alleles = sorted(re.split("[/|]", gt))
    if "." in alleles or len(alleles) > 2:
        return "none"
    if alleles == ["0", "1"]:
        return "het"
    return ("hemi" if hemizygous or len(alleles) == 1 else "hom") + (
        "_alt" if "1" in alleles else "_ref"
    )


def zygosity_counts(zygosities):
    names = ("hom_alt", "hom_ref", "het", "hemi_alt", "hemi_ref")
    return {f"num_{name}": zygosities.count(name) for name in names}


def browser_bin(start, end):
    first = start - 1
    last = max(first, end - 1)
    for shift, offset in ((17, 585), (20, 73), (23, 9), (26, 1), (29, 0)):
        if first // 2**shift == last // 2**shift:
            return offset + first // 2**shift
    return None


def overlap_length(start_a, end_a, start_b, end_b):
    return max(0, min(end_a, end_b) - max(start_a, start_b) + 1)


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def format_cell(value):
    if value is None:
        return "."
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, list):
        return "{" + ",".join(f'"{item}"' for item in value) + "}"
    return str(value)
