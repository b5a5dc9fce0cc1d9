"""Test the built-in queries on the sample tables for schema, SQL parity and result quality."""

import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from locusflow.llm import queries
from locusflow.llm.license_templates import BASE_TEMPLATES
from locusflow.llm.neighbours import measure_recall
from tests.llm import test_licenses
from tests.llm.corpora import NON_WHITESPACE, sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def columns(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "repeated_passages", "near_duplicate_components"],
)
def test_query_matches_reference_sql(spark, folder, texts, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = conn.sql(queries.get_reference_sql(name))
        result_df = getattr(queries, name)(spark, folder)
        assert result_df.columns == expected.columns
        rows = collect_sorted_tuples(result_df)
        assert len(rows) == len(texts)
        assert rows == sort_rows(expected.fetchall())


def test_embedding_neighbours_meet_recall_target(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    neighbours_df = queries.embedding_neighbours(spark, folder)
    vectors_df = queries.read_table(spark, folder, "embeddings")
    assert (
        columns(neighbours_df)
        == "query_id bigint, rank int, vec_id bigint, score double"
    )
    assert (
        measure_recall(neighbours_df, vectors_df, vectors_df.where("vec_id % 20 = 0"))
        >= 0.95
    )


def test_license_mentions(spark, folder, texts):
    result_df = queries.license_mentions(spark, folder)
    assert columns(result_df) == (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    expected = []
    for doc_id, n_words, matches in test_licenses.brute_force(texts, BASE_TEMPLATES):
        starts = [match[0] for match in matches] or [None]
        labels = {match[3] for match in matches}
        expected.append(
            (
                doc_id,
                n_words,
                len(matches),
                starts[0],
                starts[-1],
                ",".join(sorted(labels)),
            )
        )
    rows = collect_sorted_tuples(result_df)
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    assert {row[5:] for row in rows} >= {
        ("", "", 0),
        ("gpl", "gpl,gpl-3.0", 1),
        ("", "mit", 1),
    }


def test_shard_placement(spark, folder, texts):
    placement_df = queries.shard_placement(spark, folder)
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert collect_sorted_tuples(placement_df.drop("shard")) == sort_rows(digests)
    assert {row.shard for row in placement_df.collect()} == set(range(queries.N_SHARDS))


def test_toxicity_f1_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    scores_df = queries.toxicity_scores(spark, folder)
    assert (
        columns(scores_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    held_out_df = scores_df.where("held_out").join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.9
    )


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions_df = queries.language_predictions(spark, folder)
    assert columns(predictions_df).startswith(
        "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    held_out_df = predictions_df.where("held_out").join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97
    assert rejection_rate < 0.05


def test_source_mix(spark, folder, texts):
    result_df = queries.source_mix(spark, folder)
    assert columns(result_df).startswith(
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    mix_pdf = result_df.toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        i: len(NON_WHITESPACE.findall(text)) for i, text in texts
    }
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    by_source = mix_pdf.groupby("source")
    sizes = by_source["size"].sum()
    targets = by_source.target.first()
    assert (by_source.source_size.first() == sizes).all()
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2 + 1
    ).all()
    weights = np.resize([5, 2, 1], len(sizes))
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert list(targets) == pytest.approx(
        list(np.minimum(2 * sizes, weights * (targets / weights).max()))
    )
