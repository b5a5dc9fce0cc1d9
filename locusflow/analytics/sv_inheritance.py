"""Parent-of-origin inference for structural variants (SVs)."""

from pyspark.sql import DataFrame

from locusflow.functions.spans import overlaps
from locusflow.operators.keyed import CONTIG
from locusflow.operators.structural.callers import extract_sample_evidence
from locusflow.operators.transcripts import join_nearby_transcripts
from locusflow.runtime.frames import summarize
from locusflow.runtime.scratch import materialize

_SV_KEY = ["set_id", "sv_uuid"]
_SPAN_COLUMNS = [*CONTIG, "start", "end"]
# True for a carrier, false for a confirmed non-carrier, and null if the genotype is inconclusive.
_CARRIER_STATE_EXPR = (
    "CASE WHEN contains(gt, '1') THEN true WHEN NOT contains(gt, '.') THEN false END"
)
_ORIGIN_EXPR = """CASE
    WHEN father_state AND mother_state THEN 'both'
    WHEN father_state AND NOT mother_state THEN 'paternal'
    WHEN mother_state AND NOT father_state THEN 'maternal'
    WHEN NOT father_state AND NOT mother_state THEN 'de_novo'
    ELSE 'unknown' END"""


def infer_sv_origins(
    merged_calls: DataFrame, pedigree: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Infer the origin of each SV kept by ``merge_calls``, with one row per trio child carrying it.

    Family members are often called in separate files, so a sample is a carrier if any call merged
    into the SV reports it as one; ``n_calls`` counts those calls. Otherwise it is a confirmed
    non-carrier only if some call has its complete genotype. ``origin`` is ``paternal``,
    ``maternal``, ``both``, ``de_novo`` or ``unknown``. ``gene_ids`` lists the genes in
    ``transcripts`` with an exon overlapping the SV.
    """
    merged_calls = materialize(merged_calls, "merged")
    carrier_states = summarize(
        extract_sample_evidence(merged_calls),
        ["set_id", "survivor_uuid AS sv_uuid", "sample_name"],
        n_calls="count_if(contains(gt, '1'))",
        state=f"max({_CARRIER_STATE_EXPR})",
    )
    carrier_states = materialize(carrier_states, "states")
    trios = pedigree.filter("sample_name NOT IN (father, mother) AND father != mother")
    children = carrier_states.filter("state").join(trios, ["set_id", "sample_name"])
    for parent in ("father", "mother"):
        parent_states = carrier_states.selectExpr(
            *_SV_KEY, f"sample_name AS {parent}", f"state AS {parent}_state"
        )
        children = children.join(parent_states, [*_SV_KEY, parent], "left")
    svs = merged_calls.filter("kept").select(*_SV_KEY, *_SPAN_COLUMNS, "sv_type")
    child_svs = materialize(children.join(svs, _SV_KEY), "carried")

    genes = transcripts.select(*CONTIG, "gene_id", "tx_start", "tx_end", "exons")
    overlaps_exon = f"exists(exons, e -> {overlaps('start', '`end`', 'e.exon_start', 'e.exon_end')})"
    overlapping_genes = join_nearby_transcripts(
        child_svs.select(*_SPAN_COLUMNS).distinct(), genes, flank=0
    ).filter(overlaps_exon)
    genes_per_span = summarize(
        overlapping_genes, _SPAN_COLUMNS, gene_ids="sort_array(collect_set(gene_id))"
    )
    return child_svs.join(
        materialize(genes_per_span, "genes"), _SPAN_COLUMNS, "left"
    ).selectExpr(
        *(*_SV_KEY, "sample_name", "chrom AS chromosome", "start", "end", "sv_type"),
        f"{_ORIGIN_EXPR} AS origin",
        "n_calls",
        "coalesce(gene_ids, array()) AS gene_ids",
    )
