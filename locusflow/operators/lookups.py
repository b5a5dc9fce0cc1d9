"""Allele and span lookups against the lookup store, and completeness checks on its contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from locusflow.functions.contigs import NUCLEAR_CONTIGS, RELEASES
from locusflow.functions.text import is_in
from locusflow.operators.catalogues import TABLE_BY_KIND
from locusflow.operators.headers import POPULATION_KINDS
from locusflow.operators.intervals import overlap_join
from locusflow.operators.keyed import ALLELE_KEY, CONTIG, join_by_allele
from locusflow.operators.range_totals import compute_range_totals
from locusflow.runtime.frames import derive, create_local_dataframe, summarize
from locusflow.runtime.scratch import materialize

# These catalogues were only published for GRCh37.
_GRCH37_ONLY_TABLES = ("exac_var", "thousand_genomes_var")
_MEASURES = {
    "frequency": "af",
    "homozygous": "hom",
    "heterozygous": "het",
    "hemizygous": "hemi",
}

FREQUENCY_COLUMNS = [f"{kind}_frequency" for kind in POPULATION_KINDS]
POPULATION_COLUMNS = [
    f"{kind}_{measure}" for kind in POPULATION_KINDS for measure in _MEASURES
]
CATALOGUE_COLUMNS = ["in_clinvar", *POPULATION_COLUMNS]
MAX_FREQUENCY = f"greatest({', '.join(FREQUENCY_COLUMNS)})"


def lookup_catalogue_values(alleles: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return one row for each of ``alleles`` found in at least one table of the store.

    Each row has ``in_clinvar`` and the ``POPULATION_COLUMNS``, which are null where a catalogue
    lacks the allele. All five tables are queried in one join, and the store is first filtered to
    the requested alleles, so a small case never shuffles the catalogues.
    """
    is_published = (
        f"release = 'GRCh37' OR NOT {is_in('table_name', _GRCH37_ONLY_TABLES)}"
    )
    matched = (
        store_df.filter(f"table_name != 'hgmd_locus' AND ({is_published})")
        .withColumnsRenamed({"ref": "reference", "alt": "alternative"})
        .join(alleles, ALLELE_KEY, "left_semi")
    )
    return summarize(
        matched,
        ALLELE_KEY,
        in_clinvar="bool_or(table_name = 'clinvar_var')",
        **{
            f"{kind}_{measure}": f"max(if(table_name = '{TABLE_BY_KIND[kind]}', {column}, NULL))"
            for kind in POPULATION_KINDS
            for measure, column in _MEASURES.items()
        },
    )


def fill_missing_with_zero(df: DataFrame) -> DataFrame:
    """Fill null catalogue frequencies and counts with 0, and null ``in_clinvar`` with false."""
    return df.fillna({"in_clinvar": False, **dict.fromkeys(POPULATION_COLUMNS, 0)})


def with_catalogue_membership(df: DataFrame) -> DataFrame:
    """Add ``listed_in``, the catalogues containing the allele, then ``fill_missing_with_zero``."""
    name_exprs = ", ".join(
        f"if({kind}_frequency IS NULL, NULL, '{kind}')" for kind in POPULATION_KINDS
    )
    return fill_missing_with_zero(derive(df, listed_in=f"concat_ws(',', {name_exprs})"))


def restore_null_frequencies(df: DataFrame) -> DataFrame:
    """Reset the frequencies zero-filled by ``with_catalogue_membership`` to null."""
    frequency_exprs = {
        column: f"if(find_in_set('{kind}', listed_in) > 0, {column}, NULL)"
        for kind, column in zip(POPULATION_KINDS, FREQUENCY_COLUMNS)
    }
    return derive(df, **frequency_exprs).drop("listed_in")


def with_catalogue_values(
    df: DataFrame, alleles: DataFrame, store_df: DataFrame
) -> DataFrame:
    """Add catalogue values to ``df``, given its ``distinct_alleles``; missing values become 0."""
    return fill_missing_with_zero(
        join_by_allele(df, lookup_catalogue_values(alleles, store_df), "left")
    )


def join_overlapping_hgmd_loci(alleles: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return one row per allele and overlapping HGMD locus."""
    loci = store_df.filter("table_name = 'hgmd_locus'").selectExpr(
        *CONTIG, "start AS locus_start", "end AS locus_end", "variation_name"
    )
    locus_span = ("locus_start + 1", "locus_end")
    return overlap_join(alleles, loci, ("start", "end"), locus_span, bin_shift=10)


def with_clinical_counts(spans: DataFrame, store_df: DataFrame) -> DataFrame:
    """Add ``n_clinvar`` and ``n_hgmd``, the number of entries fully contained in each span."""
    first_pos = "start + if(table_name = 'hgmd_locus', 1, 0)"
    entries = store_df.filter(
        is_in("table_name", ("clinvar_var", "hgmd_locus"))
    ).selectExpr(
        *CONTIG,
        f"least({first_pos}, `end`) AS item_start",
        f"greatest({first_pos}, `end`) AS item_end",
        "if(table_name = 'clinvar_var', 1, 0) AS clinvar",
        "if(table_name = 'hgmd_locus', 1, 0) AS hgmd",
    )
    # Contained entries are those that start in the span, minus those that extend past its end.
    extends_past_end = "item_start BETWEEN start AND `end` AND item_end > `end`"
    counts = compute_range_totals(
        spans,
        entries,
        CONTIG,
        totals={
            "clinvar_begun": (
                lambda low, high: f"if(item_start BETWEEN {low} AND {high}, clinvar, 0)"
            ),
            "hgmd_begun": lambda low, high: f"if(item_start BETWEEN {low} AND {high}, hgmd, 0)",
        },
        at_end={
            "clinvar_out": f"if({extends_past_end}, clinvar, 0)",
            "hgmd_out": f"if({extends_past_end}, hgmd, 0)",
        },
    )
    return spans.join(
        materialize(counts, "counts"), [*CONTIG, "start", "end"], "left"
    ).selectExpr(
        *spans.columns,
        "coalesce(clinvar_begun - clinvar_out, 0L) AS n_clinvar",
        "coalesce(hgmd_begun - hgmd_out, 0L) AS n_hgmd",
    )


def compute_store_statistics(store_df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, the min and max start, and a ``row_no`` per table, release and contig."""
    counts = summarize(
        store_df,
        ["table_name", *CONTIG],
        n_rows="count(*)",
        min_start="min(start)",
        max_start="max(start)",
    )
    return derive(
        counts,
        row_no="row_number() OVER (PARTITION BY table_name ORDER BY release, chrom)",
    )


def check_store_completeness(
    extents: DataFrame, contigs: Sequence[str] = NUCLEAR_CONTIGS
) -> DataFrame:
    """Report ``n_rows`` and ``ok`` for each of ``contigs`` that a frequency table should cover.

    A partially imported catalogue would silently make common alleles look novel. Row counts come
    from the store's ``extents``.
    """
    expected = [
        (release, table, chrom)
        for release in RELEASES
        for table in (TABLE_BY_KIND[kind] for kind in POPULATION_KINDS)
        for chrom in dict.fromkeys(contig.removeprefix("chr") for contig in contigs)
        if release == "GRCh37" or table not in _GRCH37_ONLY_TABLES
        # The gnomAD genomes for GRCh37 have no calls on chromosome Y.
        if (release, table, chrom) != ("GRCh37", "gnomad_genome_var", "Y")
    ]
    key = ["release", "table_name", "chrom"]
    expected_df = create_local_dataframe(
        extents.sparkSession,
        expected,
        "release string, table_name string, chrom string",
    )
    row_counts = expected_df.join(
        summarize(extents, key, n_rows="sum(n_rows)"), key, "left"
    )
    return derive(row_counts, n_rows="coalesce(n_rows, 0L)", ok="n_rows IS NOT NULL")
