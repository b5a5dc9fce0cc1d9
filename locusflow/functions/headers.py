"""VCF header parsing."""

from locusflow.functions.text import quote, to_long

# Genome builds, keyed by the declared name and length of chromosome 1.
BUILDS = {
    ("1", 249_250_621): "GRCH37",
    ("chr1", 249_250_621): "HG19",
    ("1", 248_956_422): "GRCH38",
    ("chr1", 248_956_422): "HG38",
}
RELEASE_BY_BUILD = {
    "GRCH37": "GRCh37",
    "HG19": "GRCh37",
    "GRCH38": "GRCh38",
    "HG38": "GRCh38",
}

_FIXED_COLUMNS = 9


def _first_group(text: str, pattern: str) -> str:
    return f"get(regexp_extract_all({text}, {quote(pattern)}, 1), 0)"


def header_key(line: str) -> str:
    """Return the key of a ``##key=value`` line, ``CHROM`` for the column header, else null."""
    key = _first_group(line, r"\A##([^=]*)")
    return f"if(startswith({line}, '#CHROM'), 'CHROM', {key})"


def header_value(line: str) -> str:
    """Extract the value of a ``##key=value`` line; null for other lines."""
    return _first_group(line, r"(?s)\A##[^=]*=(.*)")


def declared_id(line: str) -> str:
    """Extract the ID of a ``##key=<ID=...>`` line; null for other lines."""
    return _first_group(line, r"\A##[^=]*=<ID=([^,>]*)")


def contig_length(line: str) -> str:
    """Return the length attribute of a ``##contig`` line, else null. Quoted text is ignored."""
    unquoted = f"""regexp_replace({line}, '"[^"]*"', '')"""
    length = to_long(_first_group(unquoted, "[<,]length=([^,>]*)"))
    return f"if(startswith({line}, '##contig='), {length}, NULL)"


def sample_fields(fields: str) -> str:
    """Return the per-sample fields of a tab-split line, which follow FORMAT."""
    return f"slice({fields}, {_FIXED_COLUMNS + 1}, size({fields}))"


def parse_column_line_samples(line: str) -> str:
    """Extract the distinct sample names from a ``#CHROM`` line, preserving their order."""
    fields = rf"split({line}, '\t')"
    return f"array_distinct({sample_fields(fields)})"


def first_capture(lines: str, pattern: str) -> str:
    """Extract capture group 1 from the first line matching ``pattern``; null if none matches."""
    return _first_group(
        f"get(filter({lines}, line -> line RLIKE {quote(pattern)}), 0)", pattern
    )


def sample_names(lines: str) -> str:
    """Return a file's sample names in column order. Never returns null."""
    column_line = f"get(filter({lines}, line -> startswith(line, '#CHROM')), 0)"
    return parse_column_line_samples(f"coalesce({column_line}, '')")


def genome_build(lines: str) -> str:
    """Infer the build from the first recognised declaration of chromosome 1; null if none."""
    branches = " ".join(
        f"WHEN '{name} {length}' THEN '{build}'"
        for (name, length), build in BUILDS.items()
    )
    declaration = f"concat({declared_id('line')}, ' ', {contig_length('line')})"
    return f"""get(filter(
        transform(
            filter({lines}, line -> line RLIKE '^##contig=<ID=(chr)?1,'),
            line -> CASE {declaration} {branches} END),
        build -> build IS NOT NULL), 0)"""
