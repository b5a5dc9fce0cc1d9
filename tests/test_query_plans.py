"""Tests that all physical plans, including intermediate jobs, avoid operators that scale poorly."""

import re

import pytest

from locusflow.operators.intervals import overlap_join
from locusflow.operators.keyed import distinct_alleles, join_by_allele
from tests.query_runs import QUERIES


@pytest.fixture(scope="module")
def operators_run(results, event_log):
    for query in QUERIES:
        results.start(query)
    assert all(results[query].num_columns for query in QUERIES)
    (log_path,) = event_log.glob("local-*")
    with log_path.open() as events:
        return {
            name for event in events for name in re.findall(r'"nodeName":"(\w+)', event)
        }


@pytest.mark.parametrize(
    "operator",
    [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    ],
)
def test_plans_avoid_expensive_operators(operators_run, operator):
    assert "SortMergeJoin" in operators_run
    assert operator not in operators_run


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark_with):
    """Return a DataFrame where a third of the rows share one allele, and its distinct alleles.

    Broadcast joins are disabled and AQE thresholds lowered so Spark treats it as a large table.
    """
    session = spark_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        *("sha(string(id)) AS cells", "'GRCh37' AS release", "'1' AS chrom"),
        *(
            "if(id % 3 = 0, 1, id * 1000) AS start",
            "'A' AS reference",
            "'C' AS alternative",
        ),
    )
    return skewed_df, distinct_alleles(skewed_df)


def test_allele_join_splits_skewed_partition(skewed, capsys):
    skewed_df, alleles_df = skewed
    joined_df = join_by_allele(skewed_df, alleles_df, "left")
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in capture_plan(joined_df, capsys)


def test_overlap_join_splits_skewed_partition(skewed, capsys):
    skewed_df, alleles_df = skewed
    sites_df = alleles_df.selectExpr("release", "chrom", "start AS site")
    joined_df = overlap_join(skewed_df, sites_df, ("start", "start"), ("site", "site"))
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in capture_plan(joined_df, capsys)
