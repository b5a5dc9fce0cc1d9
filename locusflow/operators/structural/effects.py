"""Predict the effects of structural variants on transcripts and genes."""

from pyspark.sql import DataFrame

from locusflow.functions.spans import overlaps
from locusflow.functions.text import first_matching_label, string_array
from locusflow.operators.transcripts import GENE_SOURCES, join_nearby_transcripts
from locusflow.options import DEFAULT_FLANK
from locusflow.runtime.frames import derive, summarize

_COVERS_TRANSCRIPT = "start <= tx_start AND `end` >= tx_end"
_OVERLAPS_EXON = (
    f"exists(exons, e -> {overlaps('start', '`end`', 'e.exon_start', 'e.exon_end')})"
)

# Ordered from most to least severe; the first matching condition determines the effect.
_EFFECTS = {
    "transcript_ablation": f"sv_type = 'DEL' AND {_COVERS_TRANSCRIPT}",
    "transcript_amplification": f"sv_type = 'DUP' AND {_COVERS_TRANSCRIPT}",
    "exon_loss_variant": f"sv_type = 'DEL' AND {_OVERLAPS_EXON}",
    "exon_variant": f"sv_type != 'DEL' AND {_OVERLAPS_EXON}",
    "intron_variant": overlaps("start", "`end`", "tx_start", "tx_end"),
    "upstream_gene_variant": "(`end` < tx_start) != (strand = '-')",
    "downstream_gene_variant": "true",
}

FEATURE_EFFECT_ORDER = ["sv_uuid", "gene_key"]
FEATURE_EFFECT_COLUMNS = ["case_id", "set_id", "sv_uuid"] + [
    f"{source}_{name}"
    for source in GENE_SOURCES
    for name in ("gene_id", "transcript_id", "transcript_coding", "effect")
]


def predict_transcript_effects(
    svs: DataFrame, transcripts: DataFrame, flank: int = DEFAULT_FLANK
) -> DataFrame:
    """Return one row per SV and nearby transcript, with its effect and biotype in ``effects``."""
    biotype = "if(coding, 'coding_transcript_variant', 'non_coding_transcript_variant')"
    pairs = join_nearby_transcripts(svs, transcripts, flank)
    return derive(pairs, effects=f"array({first_matching_label(_EFFECTS)}, {biotype})")


def feature_effects(effects: DataFrame) -> DataFrame:
    """Return one row per SV and gene, with the most severe effect from each gene source.

    ``effects`` is the output of ``predict_transcript_effects``. Genes are matched on ``gene_key``,
    the Ensembl ID where available. If one source reports exactly one gene and the other at least
    one, they are assumed to refer to the same gene even without a cross-reference: the single hit
    is merged into the other source's first row instead of getting its own.
    """
    sv_key = ["case_id", "set_id", "sv_uuid"]
    ranked = effects.selectExpr(
        f"xxhash64({', '.join(sv_key)}) AS sv_hash",
        *sv_key,
        "gene_source",
        "if(gene_source = 'refseq', coalesce(alt_gene_id, gene_id), gene_id) AS gene_key",
        f"""struct(array_position({string_array(_EFFECTS)}, effects[0]) AS severity,
            accession, gene_id, coding, effects) AS hit""",
    )
    # The aggregation and the window share one shuffle and one sort. Leading with the hash resolves
    # most sort comparisons on the first column.
    genes = summarize(
        ranked.repartition("sv_hash"),
        ["sv_hash", *sv_key, "gene_key"],
        **{
            source: f"min(if(gene_source = '{source}', hit, NULL))"
            for source in GENE_SOURCES
        },
    )

    # A window partition holds one SV's genes, so it is bounded by the number of genes on a contig.
    sv_window = f"OVER (PARTITION BY sv_hash, {', '.join(sv_key)})"
    window_columns = {}
    for source in GENE_SOURCES:
        keyed_hit = f"if({source} IS NULL, NULL, struct(gene_key, {source} AS hit))"
        window_columns |= {
            f"n_{source}": f"count({source}) {sv_window}",
            f"first_{source}": f"min({keyed_hit}) {sv_window}",
        }
    single_hit_source = first_matching_label(
        {
            "refseq": "n_refseq = 1 AND n_ensembl > 0",
            "ensembl": "n_ensembl = 1 AND n_refseq > 0",
        }
    )
    row_filter = """CASE lone
        WHEN 'refseq' THEN ensembl IS NOT NULL
        WHEN 'ensembl' THEN refseq IS NOT NULL
        ELSE true END"""
    gene_effects = derive(
        derive(genes, **window_columns), lone=single_hit_source
    ).filter(row_filter)

    columns = []
    for source, other_source in zip(GENE_SOURCES, reversed(GENE_SOURCES)):
        is_merge_target = (
            f"lone = '{source}' AND gene_key = first_{other_source}.gene_key"
        )
        hit = f"if({is_merge_target}, first_{source}.hit, {source})"
        columns += [
            f"{hit}.gene_id AS {source}_gene_id",
            f"{hit}.accession AS {source}_transcript_id",
            f"coalesce({hit}.coding, false) AS {source}_transcript_coding",
            f"coalesce({hit}.effects, array()) AS {source}_effect",
        ]
    return gene_effects.selectExpr(*sv_key, *columns, "gene_key")
