"""Aggregate transcript effects by gene and merge the two gene catalogues into one row per gene."""

from pyspark.sql import DataFrame

from locusflow.operators.components import connected_components
from locusflow.operators.effects import severity, term_bit, term_list
from locusflow.operators.keyed import ALLELE_KEY
from locusflow.operators.transcripts import GENE_SOURCES
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.parallel import prepare_lookup_for_join
from locusflow.runtime.scratch import materialize

INTERGENIC_KEY = "__intergenic__"
NO_GENE_KEY = "__none__"

# Sort keys for ranking a gene's hits; the preferred hit sorts first.
_HIT_ORDER = ["severity", "exon_dist", "accession"]
_HIT_DETAIL_COLUMNS = ["alt_gene_id", "coding", "terms", "hgvs_c", "hgvs_p"]


def select_most_severe_per_gene(pairs: DataFrame) -> DataFrame:
    """Select the transcript with the most severe ``terms`` for each allele, source and gene.

    Ties are broken by the smallest ``exon_dist``, then the smallest accession. HGVS columns are
    preserved if present.
    """
    fields = ", ".join(
        _HIT_ORDER + [name for name in _HIT_DETAIL_COLUMNS if name in pairs.columns]
    )
    group_keys = [*ALLELE_KEY, "gene_source", "gene_id"]
    hits = derive(pairs, severity=severity("terms")).selectExpr(
        *group_keys, f"struct({fields}) AS hit"
    )
    return summarize(hits, group_keys, hit="min(hit)").selectExpr(*group_keys, "hit.*")


def pair_genes(hits: DataFrame, nearest: DataFrame) -> DataFrame:
    """Pair each allele's RefSeq and Ensembl genes so that each gene is reported once.

    ``hits`` comes from ``select_most_severe_per_gene`` and ``nearest`` from
    ``find_nearest_transcripts``. Each output row has the allele key, a ``gene_key`` and the
    nullable hit structs ``refseq`` and ``ensembl``.

    The gene IDs and cross-references of an allele's hits are processed in lexicographic order.
    Each produces a row unless it matches the ID or cross-reference of a hit in an earlier row.
    The nearest transcripts share one additional row. Each aggregation group only collects the
    genes at a single locus.
    """
    intergenic = derive(nearest, terms=str(term_bit("intergenic_variant")))
    detail_columns = [name for name in _HIT_DETAIL_COLUMNS if name in hits.columns]
    hit_struct = (
        f"struct({', '.join([*_HIT_ORDER, 'gene_source', 'gene_id', *detail_columns])})"
    )
    per_allele = summarize(
        union_all([hits, intergenic]),
        ALLELE_KEY,
        genic=f"sort_array(collect_list(if(severity IS NULL, NULL, {hit_struct})))",
        nearest=f"collect_list(if(severity IS NULL, {hit_struct}, NULL))",
    )

    def find_first_hit(candidates: str, source: str, condition: str = "true") -> str:
        return f"get(filter({candidates}, h -> h.gene_source = '{source}' AND {condition}), 0)"

    hits_for_id = ", ".join(
        f"coalesce({find_first_hit('genic', source, 'h.gene_id = id')}, "
        f"{find_first_hit('genic', source, 'h.alt_gene_id = id')}) AS {source}"
        for source in GENE_SOURCES
    )
    gene_ids = (
        "sort_array(array_compact(array_union(genic.gene_id, genic.alt_gene_id)))"
    )
    with_candidates = derive(
        per_allele,
        visits=f"transform({gene_ids}, id -> struct(id AS gene_key, {hits_for_id}))",
    )

    seen_ids = ", ".join(
        f"r.{source}.gene_id, r.{source}.alt_gene_id" for source in GENE_SOURCES
    )
    gene_rows = f"""aggregate(visits, slice(visits, 1, 0), (found, visit) -> if(
        exists(found, r -> visit.gene_key IN ({seen_ids})), found, concat(found, array(visit))))"""
    nearest_hits = ", ".join(
        f"{find_first_hit('nearest', source)} AS {source}" for source in GENE_SOURCES
    )
    intergenic_row = f"""slice(
        array(struct('{INTERGENIC_KEY}' AS gene_key, {nearest_hits})), 1, least(size(nearest), 1))"""
    return with_candidates.selectExpr(
        *ALLELE_KEY, f"inline(concat({gene_rows}, {intergenic_row}))"
    )


def build_gene_annotations(genes: DataFrame) -> DataFrame:
    """Flatten the hit structs from ``pair_genes`` into columns such as ``refseq_effect``.

    A source without a hit gets nulls and an empty list of effects.
    """
    columns = []
    for source in GENE_SOURCES:
        hgvs_fields = [
            name for name in genes.schema[source].dataType.names if "hgvs" in name
        ]
        columns += [
            f"{source}.gene_id AS {source}_gene_id",
            f"{source}.accession AS {source}_transcript_id",
            f"{source}.coding AS {source}_transcript_coding",
            *(f"{source}.{name} AS {source}_{name}" for name in hgvs_fields),
            f"if({source} IS NULL, array(), {term_list(f'{source}.terms')}) AS {source}_effect",
            f"{source}.exon_dist AS {source}_exon_dist",
        ]
    return genes.selectExpr(*ALLELE_KEY, "gene_key", *columns)


def join_genes(df: DataFrame, genes: DataFrame) -> DataFrame:
    """Left join a materialized gene table on the allele key; unmatched rows get ``NO_GENE_KEY``."""
    return derive(
        df.join(genes, ALLELE_KEY, "left"),
        gene_key=f"coalesce(gene_key, '{NO_GENE_KEY}')",
    )


def group_cross_referenced_genes(exon_rows: DataFrame) -> DataFrame:
    """Group gene IDs into the connected components of the cross-reference graph.

    Returns one row per release and ID. A group of more than two IDs is ``ambiguous``: its genes
    cannot be mapped one-to-one between the catalogues.
    """
    edges = materialize(
        exon_rows.selectExpr(
            "struct(genome_release AS release, gene_id AS gene_id) AS a",
            "struct(genome_release AS release, coalesce(alt_gene_id, gene_id) AS gene_id) AS b",
        ).distinct(),
        "genes",
    )
    endpoints = edges.selectExpr("posexplode(array(a, b)) AS (side, node)")
    nodes = summarize(endpoints, ["node"], has_transcripts="bool_or(side = 0)")
    members = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node.*", "has_transcripts", "coalesce(component, node) AS component"
    )
    members = materialize(members, "members")
    groups = summarize(
        members, ["component"], group_id="min(gene_id)", group_size="count(*)"
    )
    return members.join(prepare_lookup_for_join(groups), "component").selectExpr(
        "release",
        "gene_id",
        "group_id",
        "group_size",
        "has_transcripts",
        "group_size > 2 AS ambiguous",
    )
