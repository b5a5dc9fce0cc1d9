"""Tests for failure recovery, idempotent replays and incremental updates of stored tables."""

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from locusflow.operators.genotypes import explode_calls
from locusflow.plans.assembly import Assembly
from locusflow.plans.backlog import AnnotationBacklog
from locusflow.plans.cohort import CohortTable
from locusflow.plans.store import (
    IncompleteStoreError,
    import_catalogues,
    validate_store,
)
from locusflow.queries import OPTIONS
from locusflow.runtime.filesystem import FileSystem
from locusflow.runtime.frames import create_local_dataframe, summarize
from locusflow.runtime.scratch import materialize, new_scratch_path, short_lived_scratch
from locusflow.sinks.lookup_store import LookupStore
from locusflow.sinks.manifest import Manifest
from locusflow.sinks.reports import Reports
from locusflow.sinks.tables import UnitTable, UpsertTable
from locusflow.sources.inputs import Inputs
from tests.comparison import assert_frame_equals
from tests.naive import cohort, outputs, store


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "table").startswith(checkpoint_dir or "file:")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "table")


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    long_lived_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        (file,) = materialize(spark.range(3, numPartitions=1), "brief").inputFiles()
        assert FileSystem(spark, file).exists(file)
    assert not FileSystem(spark, file).exists(file)
    assert long_lived_df.count() == 3


def test_second_writer_cannot_publish_same_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    base_snapshot = manifest.load()
    manifest.publish(base_snapshot, writer="first")
    with pytest.raises(FileExistsError):
        manifest.publish(base_snapshot, writer="second")
    assert manifest.load() == {"version": 1, "writer": "first"}


def test_upserts_are_merged_compacted_and_idempotent(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key int, n bigint",
        lambda df: summarize(df, ["key"], n="sum(n)"),
    )
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in range(20):
        batch_df = create_local_dataframe(
            spark, [(0, 1), (batch_id % 2, 10)], "key int, n bigint"
        )
        assert table.upsert(batch_df, batch_id)
        assert not table.upsert(batch_df, batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 120), (1, 100)]
    assert len(Manifest(spark, str(tmp_path)).load()["parts"]) < 10


def test_units_are_fully_replaced_only_on_commit(spark, tmp_path):
    table = UnitTable(
        spark, str(tmp_path), "unit", "unit int, value string", "unit int"
    )

    def replace_units(rows, units):
        table.replace(
            create_local_dataframe(spark, rows, "unit int, value string"),
            create_local_dataframe(spark, zip(units), "unit int"),
        )

    replace_units([(1, "a"), (1, "b"), (2, "c"), (3, "d")], [1, 2, 3])
    mtimes_before = get_file_mtimes(tmp_path)
    table.stage(
        create_local_dataframe(spark, [(2, "unfinished")], "unit int, value string")
    )
    replace_units([(1, "e"), (4, "never entered")], [1, 3])
    assert collect_sorted_tuples(table.read()) == [(1, "e"), (2, "c")]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    table.compact()
    assert collect_sorted_tuples(table.read()) == [(1, "e"), (2, "c")]
    assert len(Manifest(spark, str(tmp_path)).load()["folders"]) == 1


def test_compaction_merges_small_folders_and_skips_large_folder(spark, tmp_path):
    table = UnitTable(spark, str(tmp_path), "id", "id bigint", "id bigint")
    table.replace(spark.range(100), spark.range(100))
    (large_folder,) = Manifest(spark, str(tmp_path)).load()["folders"]
    with patch("locusflow.sinks.tables._MAX_PARTS", 2):
        for unit in range(98, 102):
            table.replace(spark.range(unit, unit + 1), spark.range(unit, unit + 1))
            table.fold_small_folders()
    folders = Manifest(spark, str(tmp_path)).load()["folders"]
    assert len(folders) == 2 and large_folder in folders
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        spark.range(102)
    )


def test_imports_replace_only_their_own_tables_and_tolerate_failed_write(
    spark, tables, tmp_path
):
    inputs = Inputs.from_parquet(spark, tables.folder)
    lookup_store = LookupStore(spark, str(tmp_path))
    reports = Reports.in_scratch(spark)
    import_catalogues(inputs, lookup_store, reports, ["clinvar", "hgmd"])
    assert (
        reports.counts["refused_catalogue_files"]
        and reports.counts["incomplete_clinvar_rows"]
    )
    assert reports.counts["too_long_alleles"]
    expected = [row for row in store.build_lookup_store(tables) if row["het"] is None]
    mtimes_before = get_file_mtimes(tmp_path)

    with pytest.raises(PySparkException, match="stopped"):
        lookup_store.replace(
            lookup_store.read().filter("start < 0 OR raise_error('stopped') IS NULL")
        )
    import_catalogues(inputs, lookup_store, Reports.in_scratch(spark), ["hgmd"])
    assert_frame_equals(lookup_store.read(), expected)

    empty_hgmd_inputs = inputs.replacing(
        hgmd_rows=inputs["hgmd_rows"].filter("false")
    ).of_release("GRCh38")
    import_catalogues(
        empty_hgmd_inputs, lookup_store, Reports.in_scratch(spark), ["hgmd"]
    )
    remaining = [
        row
        for row in expected
        if (row["table_name"], row["release"]) != ("hgmd_locus", "GRCh38")
    ]
    assert_frame_equals(lookup_store.read(), remaining)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_strict_validation_reports_missing_contigs(spark, tmp_path):
    empty_store = LookupStore(spark, str(tmp_path), "GRCh38")
    with pytest.raises(IncompleteStoreError, match="GRCh38 gnomad_exome_var X"):
        validate_store(empty_store, Reports.in_scratch(spark), strict=True)


def test_cohort_load_ignores_superseded_sets_and_duplicate_batches(
    spark, tables, tmp_path
):
    inputs = Inputs.from_parquet(spark, tables.folder)
    expected = cohort.case_set_upsert(tables)
    table = CohortTable(spark, str(tmp_path), Assembly(inputs), OPTIONS)
    superseded = inputs.of_files(
        f"set_id NOT IN {tuple({row['set_id'] for row in expected})}"
    )
    table.load(superseded)
    table.load(inputs)
    mtimes_after_load = get_file_mtimes(tmp_path)
    table.load(superseded)
    table.load(inputs)
    assert get_file_mtimes(tmp_path) == mtimes_after_load
    table.compact()
    assert_frame_equals(explode_calls(table.read()).drop("gq_is_decimal"), expected)


def test_backlog_resumes_with_unprocessed_files_after_failure(spark, tables, tmp_path):
    inputs = Inputs.from_parquet(spark, tables.folder)
    n_files = len(tables.files("small_variants"))
    backlog = AnnotationBacklog(
        spark, str(tmp_path), Assembly(inputs), LookupStore(spark, str(tmp_path))
    )
    original_commit = UnitTable.commit

    def fail_after_two_commits(table, *args):
        if table.n_commits() == 2:
            raise RuntimeError("power cut")
        original_commit(table, *args)

    with patch.object(UnitTable, "commit", fail_after_two_commits), pytest.raises(
        RuntimeError, match="power"
    ):
        backlog.run(inputs, files_per_commit=3)
    committed_ids = {row.file_id for row in backlog.progress().collect()}
    assert len(committed_ids) == 6 < n_files - 3
    assert {
        row.file_id for row in backlog.read().select("file_id").collect()
    } <= committed_ids
    contents_before = {path: path.read_bytes() for path in get_file_mtimes(tmp_path)}
    folders_before = set(tmp_path.glob("data-*"))

    backlog.run(inputs)
    assert all(
        path.read_bytes() == content for path, content in contents_before.items()
    )
    (new_folder,) = set(tmp_path.glob("data-*")) - folders_before
    assert committed_ids.isdisjoint(pq.read_table(new_folder)["file_id"].to_pylist())
    assert {
        row.file_id for row in backlog.progress().filter("run_no = 1").collect()
    } == committed_ids

    mtimes_after_resume = get_file_mtimes(tmp_path)
    backlog.run(inputs)
    assert get_file_mtimes(tmp_path) == mtimes_after_resume
    assert_frame_equals(
        backlog.progress().drop("run_no"), outputs.annotate_batch_resume(tables)
    )
