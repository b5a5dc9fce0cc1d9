"""Quality control of samples, pedigrees and variant callers."""

from pyspark.sql import DataFrame

from locusflow.analytics.common import SAMPLE_KEY, get_trio_calls
from locusflow.functions.contigs import (
    PUBLISHED_PAR,
    ParRanges,
    is_autosome,
    is_x_specific,
)
from locusflow.functions.genotypes import CARRIER_ZYGOSITIES, diploid_copies, is_carrier
from locusflow.functions.text import first_matching_label, is_in
from locusflow.operators.genotypes import explode_calls
from locusflow.runtime.frames import derive, summarize
from locusflow.runtime.parallel import prepare_lookup_for_join

_TRANSITIONS = ("A>G", "G>A", "C>T", "T>C")
_TRANSVERSIONS = ("A>C", "C>A", "A>T", "T>A", "C>G", "G>C", "G>T", "T>G")


def compute_sample_metrics(cohort: DataFrame) -> DataFrame:
    """Compute per-sample zygosity counts, variant type counts, Ts/Tv ratio and mean depth.

    All metrics except the zygosity counts use carrier calls only.
    """
    substitution = "concat(reference, '>', alternative)"
    classified = derive(
        cohort,
        snv="length(reference) = 1 AND length(alternative) = 1",
        indel="length(reference) != length(alternative)",
        transition=is_in(substitution, _TRANSITIONS),
        transversion=is_in(substitution, _TRANSVERSIONS),
    )
    return summarize(
        derive(explode_calls(classified), carries=is_carrier("zygosity")),
        SAMPLE_KEY,
        **{
            f"n_{name}": f"count_if(zygosity = '{name}')" for name in CARRIER_ZYGOSITIES
        },
        n_uncounted="count_if(zygosity = 'none')",
        n_snv="count_if(carries AND snv)",
        n_indel="count_if(carries AND indel)",
        ts_tv="try_divide(count_if(carries AND transition), count_if(carries AND transversion))",
        mean_dp="avg(if(carries, dp, NULL))",
    )


def check_sex(
    cohort: DataFrame,
    par: ParRanges = PUBLISHED_PAR,
    min_alleles: int = 5,
    male_het_threshold: float = 0.2,
) -> DataFrame:
    """Compare each sample's declared sex with the sex inferred from chrX heterozygosity.

    Males have one X, so they have almost no heterozygous calls outside its pseudo-autosomal regions.
    """
    is_informative = f"{is_x_specific('release', 'chrom', 'start', par)} AND {is_carrier('zygosity')}"
    het_rates = summarize(
        explode_calls(cohort),
        [*SAMPLE_KEY, "sex AS declared_sex"],
        n_carried=f"count_if({is_informative})",
        het_share=f"avg(if({is_informative}, if(zygosity = 'het', 1D, 0D), NULL))",
    )
    inferred_sex = first_matching_label(
        {
            "unknown": f"n_carried < {min_alleles}",
            "male": f"het_share < {male_het_threshold!r}D",
        },
        "female",
    )
    both_known = "'unknown' NOT IN (inferred_sex, declared_sex)"
    return derive(het_rates, inferred_sex=inferred_sex).selectExpr(
        *(*SAMPLE_KEY, "n_carried", "het_share", "inferred_sex", "declared_sex"),
        f"{both_known} AND inferred_sex != declared_sex AS conflict",
    )


def count_mendelian_errors(cohort: DataFrame) -> DataFrame:
    """Count, per trio, the child's autosomal genotypes that are inconsistent with the parents'."""
    dosages = {
        f"{role}_copies": diploid_copies(f"{role}.zygosity")
        for role in ("child", "father", "mother")
    }
    min_dosage = "father_copies DIV 2 + mother_copies DIV 2"
    max_dosage = "least(father_copies, 1) + least(mother_copies, 1)"
    is_testable = f"{is_autosome('chrom')} AND {' + '.join(dosages)} IS NOT NULL"
    counts = summarize(
        derive(get_trio_calls(cohort), **dosages),
        [
            "case_id",
            "child.sample_name AS sample_name",
            "father.sample_name AS father",
            "mother.sample_name AS mother",
        ],
        n_tested=f"count_if({is_testable})",
        n_errors=f"count_if({is_testable} AND (child_copies < {min_dosage} OR child_copies > {max_dosage}))",
    )
    return derive(counts, error_rate="try_divide(n_errors, n_tested)")


def compute_relatedness(cohort: DataFrame) -> DataFrame:
    """Compute the KING-robust kinship (Manichaikul et al. 2010) of each sample pair within a case.

    Kinship is about 0.5 for identical samples, 0.25 for first-degree relatives and 0 for unrelated
    samples. Alleles are pre-aggregated by the family's genotype pattern (at most 64 for a trio), so
    only the patterns are exploded into pairs.
    """
    dosage = f"if({is_autosome('chrom')}, {diploid_copies('c.zygosity')}, NULL)"
    patterns = summarize(
        derive(
            cohort,
            pattern=f"transform(calls, c -> struct(c.sample_name AS name, {dosage} AS copies))",
        ),
        ["case_id", "pattern"],
        n="count(*)",
    )
    exploded_patterns = patterns.selectExpr("*", "posexplode(pattern) AS (place, a)")
    pairs = exploded_patterns.selectExpr(
        "case_id", "n", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
    )
    both_called = "a.copies + b.copies IS NOT NULL"
    counts = summarize(
        pairs,
        ["case_id", "a.name AS sample_a", "b.name AS sample_b"],
        n_alleles=f"sum(if({both_called}, n, 0))",
        n_both_het="sum(if(a.copies = 1 AND b.copies = 1, n, 0))",
        n_opposite="sum(if(abs(a.copies - b.copies) = 2, n, 0))",
        n_het=f"sum(if({both_called}, n * (a.copies % 2 + b.copies % 2), 0))",
    )
    return derive(
        counts, kinship="try_divide(n_both_het - 2 * n_opposite, n_het)"
    ).drop("n_het")


def compute_caller_concordance(
    merged_calls: DataFrame, sv_files: DataFrame
) -> DataFrame:
    """Count, per SV type, how many of ``caller_a``'s merged SVs were confirmed by ``caller_b``.

    Only sets on which ``caller_b`` also ran are counted.
    """
    events = summarize(
        merged_calls,
        ["set_id", "survivor_uuid", "sv_type"],
        callers="collect_set(caller)",
    )
    callers_per_set = summarize(sv_files, ["set_id"], ran="collect_set(caller)")
    pairs = (
        events.join(prepare_lookup_for_join(callers_per_set), "set_id")
        .selectExpr("*", "explode(callers) AS caller_a")
        .selectExpr("*", "explode(array_remove(ran, caller_a)) AS caller_b")
    )
    counts = summarize(
        pairs,
        ["caller_a", "caller_b", "sv_type"],
        n_called="count(*)",
        n_confirmed="count_if(array_contains(callers, caller_b))",
    )
    return derive(counts, confirmed_share="n_confirmed / n_called")
