"""Test each pipeline stage, and the full pipeline, on synthetic data with edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from locusflow.runtime.scratch import materialize
from tests.llm.corpora import create_corpus, collect_sorted_tuples
from tests.llm.test_language import random_sentence

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a directory of synthetic tables and the IDs that each filter stage should drop."""
    rng = random.Random(18)
    data_dir = tmp_path_factory.mktemp("corpus")
    question = random_sentence(rng, "aa", 30)
    rows = [
        (i, random_sentence(rng, lang, 120), lang, ["a", "b", None][i % 3], None)
        for i, lang in enumerate(["aa", "bb"] * 100)
    ]
    rows += [
        rows[5],
        (None, random_sentence(rng, "aa", 50), None, "a", 0),
        (200, random_sentence(rng, "bb", 200_000), "bb", "c", 0),
    ]
    dropped_by_stage = [
        {300: None, 301: "", 302: "1 2 3", 303: "αβγ δεζ ηθι " * 30},
        {
            310: rows[0][1],
            311: rows[1][1].upper().replace("Ö", "ö"),
            312: f"kalo {rows[2][1]}",
        },
        {320: f"{random_sentence(rng, 'aa', 90)} {question}"},
    ]
    rows += [
        (i, text, None, "a", 0)
        for dropped in dropped_by_stage
        for i, text in dropped.items()
    ]
    create_corpus(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_corpus(spark, [(1, question)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir), dropped_by_stage


def test_stages_drop_expected_rows_and_match_end_to_end_run(spark, planted):
    data_dir, dropped_by_stage = planted
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), "stage"))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    row_counts = [Counter(collect_sorted_tuples(result)) for result in results]
    for before, after, dropped_ids in zip(row_counts, row_counts[1:], dropped_by_stage):
        assert set(after) == {row for row in before if row[0] not in dropped_ids}
    assert set(row_counts[3].values()) == {1}
    assert set(row_counts[4]) <= set(row_counts[3])
    assert max(row_counts[4].values()) == 2
    assert collect_sorted_tuples(results[5].drop("shard")) == collect_sorted_tuples(
        results[4]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_tuples(results[5])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, planted, stage):
    docs = create_corpus(spark, [], SCHEMA)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, planted[0])
    assert result.columns[: len(docs.columns)] == docs.columns
    assert result.collect() == []


def test_job_resumes_from_failed_stage(spark, planted, tmp_path, monkeypatch, capsys):
    started_stages = []
    conditions = ["doc_id < 3", "raise_error('stopped') IS NULL"]

    def first_stage(spark, docs, sf_dir):
        started_stages.append("first")
        return materialize(docs.filter("doc_id < 5"), "short-lived")

    def second_stage(spark, docs, sf_dir):
        started_stages.append("second")
        return docs.filter(conditions.pop())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    arguments = ["--tables", planted[0], "--output", str(tmp_path)]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(arguments)
    assert list(corpus_pipeline.get_completed_stages(spark, str(tmp_path))) == ["first"]

    corpus_pipeline.main(arguments)
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["first", "5"], ["second", "3"]]
    result = corpus_pipeline.write(spark, planted[0], str(tmp_path))
    assert collect_sorted_tuples(result.select("doc_id")) == [(0,), (1,), (2,)]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.write(spark, "other-tables", str(tmp_path))
