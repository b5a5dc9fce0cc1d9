"""Tests that every exact query returns the same rows as its brute-force implementation."""

from configparser import ConfigParser
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparison import assert_same_rows
from tests.naive import alleles, cohort, effects, outputs, scans, store, structural
from tests.query_runs import QUERIES

BRUTE_FORCE = {
    name: function
    for module in (scans, store, alleles, effects, structural, outputs, cohort)
    for name, function in vars(module).items()
    if name in QUERIES
}


@pytest.mark.parametrize(
    "other", [[{"a": 1.001}], [{"a": None}], [{"a": "1"}], [{"a": 1}] * 2, []]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1}], other, ["a"])


def without_indel_protein_changes(rows):
    """Null out the HGVS protein columns of non-SNV rows; ``test_protein_changes`` covers them."""
    null_columns = dict.fromkeys(["refseq_hgvs_p", "ensembl_hgvs_p"])
    return [row if row.get("var_type") == "snv" else row | null_columns for row in rows]


@pytest.mark.parametrize("query", [name for name in QUERIES if name in BRUTE_FORCE])
def test_query_matches_brute_force(query, results, tables):
    result = results[query]
    expected = BRUTE_FORCE[query](tables)
    assert expected
    assert_same_rows(
        without_indel_protein_changes(result.to_pylist()),
        without_indel_protein_changes(expected),
        result.column_names,
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_expected_schema(query, results):
    schema_config = ConfigParser()
    schema_config.read(Path(__file__).with_name("query_schemas.ini"))
    expected = [column.split() for column in schema_config["schemas"][query].split(",")]
    schema = from_arrow_schema(results[query].schema)
    assert [[field.name, field.dataType.simpleString()] for field in schema] == expected
