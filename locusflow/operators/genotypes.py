"""Per-sample genotype calls for small variants.

Each record already contains every sample in its file, so calls stay nested in the allele's row
and can be counted and serialized without a shuffle.
"""

from pyspark.sql import DataFrame

from locusflow.functions.cells import TRIPLE_QUOTE
from locusflow.functions.contigs import PUBLISHED_PAR, ParRanges, is_x_specific
from locusflow.functions.genotypes import (
    ZYGOSITIES,
    allele_depth,
    format_index,
    recode_genotype,
    zygosity,
)
from locusflow.functions.text import (
    is_missing,
    null_if_missing,
    split_or_empty,
    to_double,
    to_int,
)
from locusflow.operators.keyed import join_by_file
from locusflow.runtime.frames import derive, derive_once

CALL_TYPE = (
    "struct<sample_name: string, sex: string, affected: boolean, father: string, mother: string, "
    "gt: string, zygosity: string, ad: int, dp: int, gq: double, gq_is_decimal: boolean>"
)

_FORMAT_KEYS = ("GT", "AD", "DP", "GQ", "SQ")


def explode_samples(records: DataFrame) -> DataFrame:
    """Explode records into one row per entry in ``sample_names``, including samples with no data.

    Adds ``sample_name``, its 0-based index ``place``, the FORMAT ``keys`` and the sample's
    ``fields``.
    """
    with_keys = derive(records, keys=split_or_empty("format_keys", ":"))
    exploded = with_keys.selectExpr(
        "*", "posexplode(sample_names) AS (place, sample_name)"
    )
    with_fields = derive(
        exploded, fields="split(coalesce(get(samples, place), ''), ':')"
    )
    return with_fields.drop("format_keys", "samples", "sample_names")


def sample_field(key: str) -> str:
    """Build SQL for a FORMAT key's raw value in an ``explode_samples`` row; null if absent."""
    return f"get(fields, {format_index('keys', key)})"


def extract_raw_calls(records: DataFrame, call_files: DataFrame) -> DataFrame:
    """Return one row per record and sample, with FORMAT values as ``KEY=value`` strings."""
    with_sample_names = join_by_file(
        records, call_files.selectExpr("file_id", "sample_names")
    )
    key_value_pairs = f"""zip_with(keys, fields,
        (key, value) -> if({is_missing("value")}, NULL, concat(key, '=', value)))"""
    return explode_samples(with_sample_names).selectExpr(
        "file_id",
        "line_no",
        "sample_name",
        "place + 1 AS sample_no",
        f"{null_if_missing(sample_field('GT'))} AS gt",
        f"array_compact({key_value_pairs}) AS call_fields",
    )


def with_calls(
    alleles: DataFrame, samples_by_file: DataFrame, par: ParRanges = PUBLISHED_PAR
) -> DataFrame:
    """Replace each allele's raw sample data with a ``calls`` array sorted by sample name.

    ``samples_by_file`` comes from ``collect_samples_by_file``. Each call has the sample's name and
    pedigree entry, the genotype ``gt`` recoded for this allele, its ``zygosity``, the allele depth
    ``ad``, the read depth ``dp`` and the quality ``gq``. The quality is GQ, falling back to the
    somatic quality SQ and then 0; ``gq_is_decimal`` flags a non-zero value taken from SQ.
    """
    with_keys = derive(
        join_by_file(alleles, samples_by_file), keys="split(format_keys, ':')"
    )
    index_columns = {f"{key}_at": format_index("keys", key) for key in _FORMAT_KEYS}
    indexed = derive(
        with_keys,
        x_specific=is_x_specific("release", "chrom", "pos", par),
        **index_columns,
    )
    gt, ad, dp, gq, sq = (f"get(fields, {column})" for column in index_columns)
    values = f"""transform(
        transform(people, person -> split(get(samples, person.place), ':')),
        fields -> struct(
            {recode_genotype(gt, "allele_no")} AS gt,
            {allele_depth(ad, "allele_no")} AS ad,
            {to_int(dp)} AS dp,
            {to_int(gq)} AS gq,
            if(SQ_at < 0, NULL, {to_double(sq)}) AS sq))"""
    calls = f"""zip_with(people, {values}, (person, value) -> struct(
        person.sample_name AS sample_name,
        person.sex AS sex,
        person.affected AS affected,
        person.father AS father,
        person.mother AS mother,
        value.gt AS gt,
        {zygosity("value.gt", "x_specific AND person.sex = 'male'")} AS zygosity,
        value.ad AS ad,
        coalesce(value.dp, 0) AS dp,
        coalesce(CAST(value.gq AS DOUBLE), value.sq, 0D) AS gq,
        value.gq IS NULL AND coalesce(value.sq, 0D) != 0 AS gq_is_decimal))"""
    columns_to_drop = [
        "format_keys",
        "samples",
        "people",
        "keys",
        "x_specific",
        *index_columns,
    ]
    return derive_once(indexed, calls=calls).drop(*columns_to_drop)


def explode_calls(alleles: DataFrame) -> DataFrame:
    """Explode ``calls`` into one row per allele and sample, with the call fields as columns."""
    return alleles.selectExpr("*", "inline(calls)").drop("calls")


def with_genotype_counts(df: DataFrame) -> DataFrame:
    """Add counts of ``calls`` by zygosity, such as ``num_hom_alt`` and ``num_het``."""
    counts = {
        f"num_{name}": f"size(calls) - size(array_remove(calls.zygosity, '{name}'))"
        for name in ZYGOSITIES
    }
    return derive(df, **counts)


def with_genotype_json(alleles: DataFrame) -> DataFrame:
    """Serialize ``calls`` to ``genotype``, a JSON column keyed by sample, for database import."""
    quote = TRIPLE_QUOTE
    entry = f"""concat(
        '{quote}', replace(c.sample_name, '{quote}', ''), '{quote}:{{{quote}gt{quote}:{quote}', c.gt,
        '{quote},{quote}ad{quote}:', c.ad, ',{quote}dp{quote}:', c.dp, ',{quote}gq{quote}:',
        if(c.gq_is_decimal, CAST(c.gq AS STRING), CAST(CAST(c.gq AS INT) AS STRING)), '}}')"""
    return derive(
        alleles,
        genotype=f"concat('{{', array_join(transform(calls, c -> {entry}), ','), '}}')",
    )
