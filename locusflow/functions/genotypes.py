"""Per-allele genotype recoding and zygosity classification."""

from locusflow.functions.text import is_in, is_missing, quote, string_array, to_int

# Ordered to match the count columns of the annotated tables.
ZYGOSITIES = ("hom_alt", "hom_ref", "het", "hemi_alt", "hemi_ref")
COUNT_COLUMNS = tuple(f"num_{name}" for name in ZYGOSITIES)
CARRIER_ZYGOSITIES = ("het", "hom_alt", "hemi_alt")
CARRIER_COUNTS = tuple(f"num_{name}" for name in CARRIER_ZYGOSITIES)

# Maps each counted genotype to its zygosity at a (diploid, haploid) locus.
_ZYGOSITY_BY_GENOTYPE = {
    "0/1": ("het", "het"),
    "0/0": ("hom_ref", "hemi_ref"),
    "1/1": ("hom_alt", "hemi_alt"),
    "0|1": ("het", "het"),
    "1|0": ("het", "het"),
    "0|0": ("hom_ref", "hemi_ref"),
    "1|1": ("hom_alt", "hemi_alt"),
    "0": ("hemi_ref", "hemi_ref"),
    "1": ("hemi_alt", "hemi_alt"),
}
_COUNTED_GENOTYPES = ",".join(_ZYGOSITY_BY_GENOTYPE)


def format_index(format_keys: str, key: str) -> str:
    """Return the 0-based index of a key in the FORMAT keys, or -1 if it is absent."""
    return f"CAST(array_position({format_keys}, {quote(key)}) - 1 AS INT)"


def recode_genotype(gt: str, allele_index: str) -> str:
    """Recode GT as biallelic: 1 for the given allele, 0 for any other, a dot for a no-call.

    Phased calls keep their order; unphased ones are sorted, so ``1/2`` gives ``0/1`` for both
    alleles. Common genotypes that are already in this form skip the recoding.
    """
    recoded_alleles = rf"""transform(split(coalesce({gt}, ''), '[/|]'), piece -> CASE
        WHEN NOT piece RLIKE r'\A[0-9]+\z' THEN '.'
        WHEN try_cast(piece AS INT) = {allele_index} THEN '1'
        ELSE '0' END)"""
    return f"""CASE
        WHEN {allele_index} = 1 AND find_in_set({gt}, '{_COUNTED_GENOTYPES}') > 0 THEN {gt}
        WHEN contains({gt}, '|') THEN array_join({recoded_alleles}, '|')
        ELSE array_join(sort_array({recoded_alleles}), '/') END"""


def allele_depth(ad: str, allele_index: str) -> str:
    """Return an allele's read depth: 0 if unknown, -1 if AD has no entry for the allele."""
    depths = f"split({ad}, ',')"
    return f"""coalesce(
        {to_int(f"get({depths}, {allele_index})")},
        if({is_missing(ad)} OR size({depths}) > {allele_index}, 0, -1))"""


def zygosity(gt: str, is_haploid: str) -> str:
    """Map a recoded genotype to one of ``ZYGOSITIES``, or ``none`` if partial or polyploid.

    Where the sample is haploid at the locus (``is_haploid``), homozygous calls are hemizygous.
    """
    diploid, haploid = (
        string_array(["none", *names]) for names in zip(*_ZYGOSITY_BY_GENOTYPE.values())
    )
    return f"if({is_haploid}, {haploid}, {diploid})[find_in_set({gt}, '{_COUNTED_GENOTYPES}')]"


def is_carrier(zygosity_name: str) -> str:
    """Check whether a call has at least one copy of the allele."""
    return is_in(zygosity_name, CARRIER_ZYGOSITIES)


def diploid_copies(zygosity_name: str) -> str:
    """Return the allele dosage (0, 1 or 2) of a diploid call; null for other calls."""
    return f"CASE {zygosity_name} WHEN 'hom_ref' THEN 0 WHEN 'het' THEN 1 WHEN 'hom_alt' THEN 2 END"
