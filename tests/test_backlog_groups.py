"""Test that the number of passes over records, genes and the store does not grow with backlog size."""

from unittest.mock import patch

from locusflow.plans import small_variants
from locusflow.plans.assembly import Assembly
from locusflow.plans.backlog import AnnotationBacklog
from locusflow.runtime.frames import conform_to_schema
from locusflow.runtime.scratch import materialize
from locusflow.sinks.lookup_store import LookupStore
from locusflow.sources.inputs import Inputs
from locusflow.sources.schemas import INPUT_SCHEMAS

# SQL expressions for synthetic variant call files with one record each.
TABLES = {
    "input_files": (
        *("'small_variants' AS kind", "id AS set_id", "'GRCh37' AS genome_release"),
        *(
            "timestamp_seconds(id) AS received_at",
            "array('##fileformat=VCFv4.2') AS header_lines",
        ),
    ),
    "small_variant_records": (
        *("2 AS line_no", "'1' AS chrom", "id % 50 + 1 AS pos"),
        *("'A' AS ref_allele", "'C' AS alt_alleles"),
    ),
}


def test_large_backlog_annotates_alleles_once_and_commits_four_groups(spark, tmp_path):
    tables = {
        name: conform_to_schema(
            spark.range(6001).selectExpr("id AS file_id", *exprs), INPUT_SCHEMAS[name]
        )
        for name, exprs in TABLES.items()
    }
    materialized_tables = {name: materialize(df, name) for name, df in tables.items()}
    inputs = Inputs.from_tables(spark, **materialized_tables)
    path = str(tmp_path)
    backlog = AnnotationBacklog(spark, path, Assembly(inputs), LookupStore(spark, path))

    predict_effects = small_variants.predict_effects
    with patch.object(
        small_variants, "predict_effects", wraps=predict_effects
    ) as predict_spy:
        backlog.run(inputs)
    assert predict_spy.call_count == 1
    assert len(list(tmp_path.glob("data-*"))) == 4
    progress = backlog.progress().select("file_id", "status", "n_rows").collect()
    assert sorted(map(tuple, progress)) == [
        (file_id, "done", 1) for file_id in range(6001)
    ]
