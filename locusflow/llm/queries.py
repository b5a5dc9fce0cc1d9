"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes ``(spark, folder)``. The tables are ``documents`` (doc_id, text, lang, source),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic).
The ``sql`` folder contains DuckDB reference queries for the exact results.
"""

from collections.abc import Iterable
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.text import quote
from locusflow.llm.decontamination import find_contamination
from locusflow.llm.jaccard import jaccard_join
from locusflow.llm.language import fit_language_identifier, identify_languages
from locusflow.llm.license_templates import BASE_TEMPLATES
from locusflow.llm.licenses import scan_licenses
from locusflow.llm.mixing import Mixer, Source
from locusflow.llm.neighbours import find_nearest_neighbours
from locusflow.llm.repeats import remove_repeats
from locusflow.llm.secret_scan import BASE_RULES, SecretLedger
from locusflow.llm.sharding import assign_shards, write_shards
from locusflow.llm.toxicity import fit_toxicity_model, score_toxicity
from locusflow.llm.words import SPACED_WORD
from locusflow.runtime.frames import derive
from locusflow.runtime.parallel import spread
from locusflow.runtime.scratch import new_scratch_path

# The mix has 1.5 times the corpus word count and uses each document at most twice.
MIX_SHARE, MIX_EPOCHS = 1.5, 2
N_SHARDS = 64

_TOXICITY_TEST_FOLD = "crc32(string(doc_id)) % 5 = 0"
_LANGUAGE_TEST_FOLD = "crc32(string(doc_id)) % 4 = 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for the columns of a query that have exact results."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def mix_weights(sources: Iterable[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 5, 2, 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"), "doc_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each vector whose ID is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items it matches."""
    findings = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return findings.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of base-rule findings, and spans from all rules."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secrets"))
    scanned = ledger.scan(read_table(spark, folder, "documents"), key=["doc_id"])
    kinds = [rule.kind for rule in BASE_RULES]

    def format_spans(findings_expr: str) -> str:
        spans = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans}, ',')"

    base_findings = f"filter(findings, f -> f.kind IN ({', '.join(map(quote, kinds))}))"
    return scanned.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-gram, and hash the remaining words."""
    remaining = f"regexp_extract_all(text, {quote(SPACED_WORD)}, 0)"
    return remove_repeats(_read_documents(spark, folder), window=20).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(array_join({remaining}, ' '), 256) AS kept_sha256",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and degree, at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join(_read_documents(spark, folder))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's shard and text digest."""
    assigned = assign_shards(read_table(spark, folder, "documents"), N_SHARDS)
    written = write_shards(assigned, new_scratch_path(spark, "shards"))
    return written.selectExpr("doc_id", "shard", "sha2(text, 256) AS text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of labels from training."""
    docs = _read_documents(spark, folder)
    train_labels = read_table(spark, folder, "labels").filter(
        f"NOT ({_TOXICITY_TEST_FOLD})"
    )
    return score_toxicity(docs, fit_toxicity_model(docs, train_labels)).selectExpr(
        "doc_id",
        f"{_TOXICITY_TEST_FOLD} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language and rejection flag, holding out 25% from training."""
    docs = _read_documents(spark, folder)
    identifier = fit_language_identifier(docs.filter(f"NOT ({_LANGUAGE_TEST_FOLD})"))
    return identify_languages(docs, identifier).selectExpr(
        "doc_id", f"{_LANGUAGE_TEST_FOLD} AS held_out", "* EXCEPT (doc_id)"
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base-template positions, all licence labels and top similarity."""
    scanned = scan_licenses(_read_documents(spark, folder))
    base_matches = f"filter(matches, m -> m.template < {len(BASE_TEMPLATES)})"
    return derive(scanned, base=base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0) AS score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source size, source target and word count selected for the mix."""
    mixer = Mixer(_read_documents(spark, folder))
    return mixer.select(
        mix_weights(mixer.source_sizes()), MIX_SHARE, MIX_EPOCHS
    ).selectExpr(
        "doc_id",
        "size",
        "uses[0].source_size AS source_size",
        "uses[0].target AS target",
        "size * copies AS taken",
        "uses[0].source AS source",
        "copies",
    )
