"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous
stage. All but the last return their input columns unchanged. ``sf_dir`` is the directory containing
the ``documents`` and ``benchmark`` tables. Every stage returns an empty result for empty input.

Usage: ``spark-submit corpus_pipeline.py --tables DIR --output DIR``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from locusflow.llm.decontamination import drop_contaminated
from locusflow.llm.jaccard import drop_near_duplicates
from locusflow.llm.language import drop_rejected, fit_language_identifier
from locusflow.llm.mixing import Mixer
from locusflow.llm.queries import (
    MIX_EPOCHS,
    MIX_SHARE,
    N_SHARDS,
    mix_weights,
    read_table,
)
from locusflow.llm.sharding import assign_shards, sort_by_shard
from locusflow.llm.tasks import freeing_shuffles
from locusflow.runtime.parallel import spread
from locusflow.runtime.scratch import (
    new_scratch_path,
    short_lived_scratch,
    write_and_read,
)
from locusflow.runtime.session import create_session
from locusflow.sinks.manifest import Manifest


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents matching no language.

    Documents whose text is null or has no letters are dropped. Those with a null ``lang`` are
    classified like any other. If no document has a language label, all documents are kept.
    """
    docs = spread(docs, "doc_id")
    identifier = fit_language_identifier(docs)
    return drop_rejected(docs, identifier) if identifier.languages else docs


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of exact or near duplicates.

    Identical rows collapse to one. Documents with no words or no ID are not grouped and are kept.
    """
    return drop_near_duplicates(spread(docs, "doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Rows with no words are kept.
    """
    return drop_contaminated(
        spread(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight.

    A document sampled twice yields two identical rows. Null is treated as a separate source, and
    documents with no words are dropped.
    """
    mixer = Mixer(spread(docs, "doc_id"))
    return mixer.mix(mix_weights(mixer.source_sizes()), MIX_SHARE, MIX_EPOCHS)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` column and sort all rows by shard.

    Rows with the same ID, including null, go to the same shard. Copies of a document are spread
    out within that shard.
    """
    return sort_by_shard(assign_shards(docs, N_SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def get_completed_stages(spark: SparkSession, output: str) -> dict[str, dict]:
    """Return the ``folder`` and ``n_rows`` of each completed stage in ``output``, keyed by name."""
    return Manifest(spark, output).load().get("stages", {})


def write(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages on ``documents``, write each result under ``output``, and return the last.

    A stage is committed to the manifest once all its Parquet files are written and is never rerun,
    so an interrupted job resumes at the first incomplete stage. Each output is tied to one input
    directory, which must not change between runs. Passing a different one raises ``ValueError``.
    """
    manifest = Manifest(spark, output)
    tables_dir = sf_dir.rstrip("/")
    if (recorded_dir := manifest.load().get("tables", tables_dir)) != tables_dir:
        raise ValueError(
            f"{output} was made from {recorded_dir}, not from {tables_dir}"
        )
    docs = read_table(spark, sf_dir, "documents")
    completed = get_completed_stages(spark, output)
    for name, stage in STAGES:
        if name in completed:
            docs = spark.read.parquet(manifest.path_of(completed[name]["folder"]))
            continue
        folder = manifest.new_folder(name)
        with short_lived_scratch(spark):
            result = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                docs = write_and_read(result, manifest.path_of(folder))
        completed[name] = {"folder": folder, "n_rows": docs.count()}
        manifest.publish(manifest.load(), tables=tables_dir, stages=completed)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in scratch storage."""
    return write(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output folder."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents and benchmark as Parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped job"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    write(spark, args.tables, args.output)
    for name, stage in get_completed_stages(spark, args.output).items():
        print(name, stage["n_rows"], stage["folder"], sep="\t")


if __name__ == "__main__":
    main()
