"""Queries that replay an input table through a streaming job and return the job's final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusflow.plans.assembly import Assembly
from locusflow.plans.small_variants import SmallVariants
from locusflow.plans.store import ALLELE_KINDS
from locusflow.queries import OPTIONS, SV_OPTIONS
from locusflow.queries.store import imported_store
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import new_scratch_path
from locusflow.sources.inputs import Inputs
from locusflow.streaming.base import replay
from locusflow.streaming.small_variants import (
    AlleleAnnotation,
    CohortCounts,
    FrequencyUpsert,
)
from locusflow.streaming.structural_variants import SvMerge
from locusflow.streaming.uploads import HourlyUploadCounts, SiteIngest


def stream_vcf_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate uploaded lines and ingest them into a typed table of sites."""
    job = SiteIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(replay(Inputs.from_parquet(spark, folder), "upload_lines"))


def stream_upload_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts and error rates for uploaded lines."""
    job = HourlyUploadCounts(spark, new_scratch_path(spark, "hourly"))
    return job.catch_up(replay(Inputs.from_parquet(spark, folder), "upload_lines"))


def stream_annotate_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate incoming small-variant records with genotype counts and frequencies."""
    static_plan = SmallVariants(Inputs.from_parquet(spark, folder), OPTIONS)
    stream, store, _ = run_concurrently(
        partial(replay, static_plan.inputs, "small_variant_records"),
        partial(imported_store, static_plan.inputs, ALLELE_KINDS, static_plan.assembly),
        lambda: static_plan.people,
    )
    return AlleleAnnotation(
        static_plan, new_scratch_path(spark, "annotation"), store
    ).catch_up(stream)


def stream_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running in-house carrier counts per allele as call records arrive."""
    static_plan = SmallVariants(Inputs.from_parquet(spark, folder), OPTIONS)
    stream, job = run_concurrently(
        partial(replay, static_plan.inputs, "small_variant_records"),
        partial(CohortCounts, static_plan, new_scratch_path(spark, "counts")),
    )
    return job.catch_up(stream)


def stream_frequency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming population records into the four frequency tables."""
    inputs = Inputs.from_parquet(spark, folder)
    job = FrequencyUpsert(
        inputs, new_scratch_path(spark, "frequencies"), Assembly(inputs).genome
    )
    return job.catch_up(replay(inputs, "population_records"))


def stream_sv_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Update each set's merged SVs as its callers' records arrive, possibly out of order."""
    inputs = Inputs.from_parquet(spark, folder)
    job = SvMerge(inputs, new_scratch_path(spark, "merge"), SV_OPTIONS)
    return job.catch_up(replay(inputs, "sv_records"))
