"""Tests that streaming jobs recover from a mid-batch failure without losing or duplicating rows."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from locusflow.plans.small_variants import SmallVariants
from locusflow.plans.store import ALLELE_KINDS
from locusflow.queries import OPTIONS, SV_OPTIONS
from locusflow.queries.store import imported_store
from locusflow.runtime.parallel import run_concurrently
from locusflow.sinks.manifest import Manifest
from locusflow.sources.inputs import Inputs
from locusflow.streaming.base import replay
from locusflow.streaming.small_variants import (
    AlleleAnnotation,
    CohortCounts,
    FrequencyUpsert,
)
from locusflow.streaming.structural_variants import SvMerge
from locusflow.streaming.uploads import HourlyUploadCounts, SiteIngest
from tests.comparison import assert_frame_equals
from tests.naive import alleles, scans, store, structural

EXPECTED = {
    SiteIngest: scans.stream_vcf_ingest,
    HourlyUploadCounts: scans.stream_upload_hourly,
    AlleleAnnotation: alleles.stream_annotate_alleles,
    CohortCounts: alleles.stream_cohort_counts,
    FrequencyUpsert: store.stream_frequency_upsert,
    SvMerge: structural.stream_sv_merge,
}


@pytest.fixture(scope="module")
def resumed(spark, tables, tmp_path_factory):
    """Fail each job after a table commit in its second batch, restart it, and return jobs by type."""
    inputs = Inputs.from_parquet(spark, tables.folder)
    static_plan = SmallVariants(inputs, OPTIONS)
    catalogues = imported_store(inputs, ALLELE_KINDS, static_plan.assembly)
    job_specs = [
        (partial(SiteIngest, spark), "upload_lines"),
        (partial(HourlyUploadCounts, spark), "upload_lines"),
        (
            partial(AlleleAnnotation, static_plan, store=catalogues),
            "small_variant_records",
        ),
        (partial(CohortCounts, static_plan), "small_variant_records"),
        (
            partial(FrequencyUpsert, inputs, genome=static_plan.assembly.genome),
            "population_records",
        ),
        (partial(SvMerge, inputs, options=SV_OPTIONS), "sv_records"),
    ]
    base_dir = str(tmp_path_factory.mktemp("streams"))
    original_publish = Manifest.publish
    restarted_paths = []

    def publish_and_fail(manifest, snapshot, **changes):
        original_publish(manifest, snapshot, **changes)
        table_path = manifest.path_of("")
        is_first_run = table_path.startswith(base_dir) and not table_path.startswith(
            tuple(restarted_paths)
        )
        if is_first_run and snapshot["version"] == 1:
            raise RuntimeError("power cut")

    def fail_and_restart(job_factory, table_name):
        path = f"{base_dir}/{job_factory.func.__name__}"
        stream_df = replay(inputs, table_name, n_batches=3)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job_factory(path).catch_up(stream_df)
        restarted_paths.append(path)
        job = job_factory(path)
        job.catch_up(stream_df)
        return job

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Manifest, "publish", publish_and_fail)
        completed_jobs = run_concurrently(
            *(partial(fail_and_restart, *spec) for spec in job_specs)
        )
    return {type(job): job for job in completed_jobs}


@pytest.mark.parametrize("job", EXPECTED)
def test_resumed_stream_matches_batch_result(job, resumed, tables):
    assert_frame_equals(resumed[job].read(), EXPECTED[job](tables))


def test_malformed_lines_are_quarantined_once(resumed, tables):
    lines = scans.vcf_validation(tables)
    malformed = [line for line in lines if line["verdict"].startswith("bad_")]
    assert_frame_equals(resumed[SiteIngest].quarantined(), malformed)
