"""Transform population and clinical catalogues into lookup table rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from locusflow.functions.contigs import normalize_contig
from locusflow.functions.info import has_info_flag, info_list, info_lookup, info_subset
from locusflow.functions.text import quote, to_double, to_int
from locusflow.operators.alleles import sequence_alleles
from locusflow.operators.genome import Genome
from locusflow.operators.headers import POPULATION_KINDS, filter_files_by_kind
from locusflow.operators.keyed import CONTIG, INPUT_ORDER, join_by_file, last_wins
from locusflow.operators.normalize import normalize_alleles
from locusflow.runtime.frames import derive, summarize

# Target lookup table for each kind of catalogue file.
TABLE_BY_KIND = {
    "exac": "exac_var",
    "thousand_genomes": "thousand_genomes_var",
    "gnomad_exomes": "gnomad_exome_var",
    "gnomad_genomes": "gnomad_genome_var",
    "clinvar": "clinvar_var",
    "hgmd": "hgmd_locus",
}
# Required columns of the TSV catalogues. ClinVar files may have extra trailing columns.
CLINVAR_HEADER = (
    "release",
    "chromosome",
    "start",
    "end",
    "bin",
    "reference",
    "alternative",
)
HGMD_HEADER = ("release", "chromosome", "start", "end", "bin", "variation_name")

STORED_ALLELE_KEY = ["start", *CONTIG, "ref", "alt", "table_name"]
ALLELE_INPUT_ORDER = [*INPUT_ORDER, "allele_no"]

# The maximum allele length is 1000 bases in the frequency tables and 999 in the ClinVar table.
IS_ALLELE_TOO_LONG = (
    "greatest(length(ref), length(alt)) > if(table_name = 'clinvar_var', 999, 1000)"
)

# INFO keys for each catalogue's heterozygous, homozygous and hemizygous counts.
_GNOMAD_KEYS = {"het": "AC", "hom": "nhomalt", "hemi": "AC_male"}
_COUNT_KEYS = {
    "exac": {"het": "AC_Het", "hom": "AC_Hom", "hemi": "AC_Hemi"},
    "thousand_genomes": {"het": "Het", "hom": "Hom", "hemi": "Hemi"},
    "gnomad_exomes": _GNOMAD_KEYS,
    "gnomad_genomes": _GNOMAD_KEYS,
}
_EXTRA_INFO_KEYS = ("AF", "AC_XY", "nonpar")


def _lookup_by_kind(values: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{quote(kind)}, {quote(value)}" for kind, value in values.items()
    )
    return f"map({pairs})[kind]"


def _get_allele_count(counts: str) -> str:
    """Build SQL for the current ALT's count. Biallelic ExAC sites use the second value if present."""
    use_second = (
        f"kind = 'exac' AND size({counts}) > 1 AND NOT contains(alt_alleles, ',')"
    )
    return to_int(f"get({counts}, if({use_second}, 1, allele_no - 1))")


def parse_frequency_records(
    records: DataFrame, files: DataFrame, genome: Genome
) -> DataFrame:
    """Parse population records into normalised alleles with their counts and frequencies.

    Returns one row per ALT with ``STORED_ALLELE_KEY``, ``end``, the counts ``het``, ``hom`` and
    ``hemi``, the frequency ``af`` and ``ALLELE_INPUT_ORDER``. Missing values default to 0. INFO key
    names are joined in per file, so any mix of catalogues is read in a single scan.

    gnomAD reports the total allele count rather than the heterozygous count, and its male allele
    count is hemizygous only at sites flagged as outside the pseudo-autosomal regions.
    """
    count_cols = ("het", "hom", "hemi")
    sources = filter_files_by_kind(files, *POPULATION_KINDS).selectExpr(
        *("file_id", "kind", "release", "file_rank"),
        f"{_lookup_by_kind(TABLE_BY_KIND)} AS table_name",
        *(
            f"{_lookup_by_kind({kind: keys[name] for kind, keys in _COUNT_KEYS.items()})} AS {name}_key"
            for name in count_cols
        ),
    )
    info_keys = sorted({key for keys in _COUNT_KEYS.values() for key in keys.values()})
    pruned = derive(records, info=info_subset("info", [*info_keys, *_EXTRA_INFO_KEYS]))
    alleles = normalize_alleles(sequence_alleles(join_by_file(pruned, sources)), genome)

    with_count_arrays = derive(
        alleles,
        **{
            name: f"split({info_lookup('info', f'{name}_key')}, ',')"
            for name in count_cols
        },
    )
    is_gnomad = "startswith(kind, 'gnomad')"
    xy_allele_count = to_int(f"get({info_list('info', 'AC_XY')}, allele_no - 1)")
    parsed = derive(
        with_count_arrays,
        het=f"coalesce({_get_allele_count('het')}, 0)",
        hom=f"coalesce({_get_allele_count('hom')}, 0)",
        hemi=f"""if({is_gnomad} AND NOT {has_info_flag("info", "nonpar")}, 0,
            coalesce({_get_allele_count("hemi")}, if({is_gnomad}, {xy_allele_count}, NULL), 0))""",
        af=to_double(f"get({info_list('info', 'AF')}, allele_no - 1)"),
    )
    return parsed.selectExpr(
        *(
            "table_name",
            *CONTIG,
            "start",
            "end",
            "reference AS ref",
            "alternative AS alt",
        ),
        f"if({is_gnomad}, coalesce(try_cast(het - 2L * hom - hemi AS INT), 0), het) AS het",
        *("hom", "hemi", "coalesce(af, 0D) AS af", *ALLELE_INPUT_ORDER),
    )


def latest_statements(statements: DataFrame) -> DataFrame:
    """Deduplicate ``parse_frequency_records`` output by allele, keeping the last in input order."""
    return last_wins(statements, STORED_ALLELE_KEY, ALLELE_INPUT_ORDER)


def audit_frequency_import(statements: DataFrame) -> DataFrame:
    """Compute per-file import counts from the output of ``parse_frequency_records``.

    Each of a file's ``n_alleles`` is either too long, superseded by a later record for the same
    normalised allele, or stored. ``n_stored`` sums to the lookup tables' total row count.
    """
    file_key = ["file_id", "table_name", "release"]
    input_counts = summarize(
        statements,
        file_key,
        n_alleles="count(*)",
        n_too_long=f"count_if({IS_ALLELE_TOO_LONG})",
    )
    stored_counts = summarize(
        latest_statements(statements.filter(f"NOT {IS_ALLELE_TOO_LONG}")),
        file_key,
        n_stored="count(*)",
    )
    counts = input_counts.join(stored_counts, file_key, "left").fillna({"n_stored": 0})
    return derive(counts, n_superseded="n_alleles - n_too_long - n_stored")


def check_tsv_headers(files: DataFrame) -> DataFrame:
    """Return the ClinVar and HGMD files with their ``header`` and an ``ok`` flag for its validity."""
    clinvar, hgmd = (
        quote("\t".join(names)) for names in ((*CLINVAR_HEADER, ""), HGMD_HEADER)
    )
    with_header = derive(
        filter_files_by_kind(files, "clinvar", "hgmd"), header="get(header_lines, 0)"
    )
    is_valid = rf"if(kind = 'clinvar', startswith(concat(header, '\t'), {clinvar}), header = {hgmd})"
    return derive(with_header, ok=f"coalesce({is_valid}, false)")


def _parse_tsv_entries(
    rows: DataFrame, files: DataFrame, kind: str, **required_cols: str
) -> DataFrame:
    valid_files = check_tsv_headers(files).filter(f"kind = '{kind}' AND ok")
    required_cols = {
        "release": "genome_release",
        "chrom": normalize_contig("chromosome"),
        "start": "start_pos",
        "end": "end_pos",
        **required_cols,
    }
    return derive(
        rows.join(valid_files.selectExpr("file_id", "file_rank"), "file_id"),
        table_name=quote(TABLE_BY_KIND[kind]),
        complete=" AND ".join(f"{expr} IS NOT NULL" for expr in required_cols.values()),
        **required_cols,
    ).drop(
        "genome_release",
        "chromosome",
        "start_pos",
        "end_pos",
        "reference",
        "alternative",
    )


def clinvar_entries(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Parse ClinVar files with valid headers. ``complete`` is false if any key field is null."""
    return _parse_tsv_entries(
        rows, files, "clinvar", ref="reference", alt="alternative"
    )


def hgmd_entries(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Parse HGMD files with valid headers. ``complete`` is false if any required field is null."""
    return _parse_tsv_entries(rows, files, "hgmd", variation_name="variation_name")


def get_latest_clinvar_alleles(entries: DataFrame) -> DataFrame:
    """Return the latest complete entry for each allele. Alleles are not normalised."""
    return last_wins(
        entries.filter("complete").drop("complete"), STORED_ALLELE_KEY, INPUT_ORDER
    )


def get_latest_hgmd_loci(entries: DataFrame) -> DataFrame:
    """Return the latest complete entry for each locus. ``start`` is 0-based, as in the source."""
    locus_key = ["start", "end", *CONTIG, "table_name"]
    loci = last_wins(
        entries.filter("complete").drop("complete"), locus_key, INPUT_ORDER
    )
    return derive(loci, ref="''", alt="''")


def parse_release_notes(entries: DataFrame) -> DataFrame:
    """Split ``name:version`` notes into ``db_name`` and ``release``; ``ok`` if both are non-empty."""
    parsed = derive(
        entries,
        db_name="get(split(entry, ':'), 0)",
        release="get(split(entry, ':'), 1)",
    )
    return derive(parsed, ok="coalesce(db_name != '' AND release != '', false)")
