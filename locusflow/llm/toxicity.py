"""Toxicity scoring with a subword classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from locusflow.llm.subwords import SubwordClassifier, TrainingOptions
from locusflow.llm.tasks import (
    BLOCK_BYTES,
    map_blocks,
    materialize_to_scratch,
    broadcast_value,
    iter_text_blocks,
    select_id_and_text,
)
from locusflow.runtime.frames import summarize, union_all


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct, untruncated texts per class by hash, without shuffling unsampled text."""
    texts = select_id_and_text(docs).selectExpr(
        "doc_id", "coalesce(text, '') AS text", "xxhash64(text) AS draw"
    )
    typed_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    examples = summarize(
        texts.selectExpr("doc_id", "draw", "octet_length(text) AS size").join(
            typed_labels, "doc_id"
        ),
        ["toxic", "draw", "size"],
        doc_id="min(doc_id)",
    )
    examples = materialize_to_scratch(
        examples.filter(f"size <= {max_bytes}"), "examples"
    )
    candidates = union_all(
        examples.filter(f"toxic = {c}").orderBy("draw").limit(max_rows) for c in (0, 1)
    )
    running_totals = candidates.selectExpr(
        "*", "sum(size) OVER (PARTITION BY toxic ORDER BY draw) AS total"
    )
    sampled_texts = texts.join(
        broadcast(running_totals.filter(f"total <= {max_bytes}")), ["doc_id", "draw"]
    )
    sample = sampled_texts.select("draw", "toxic", "text").distinct().toArrow()
    return sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 5000,
    bytes_per_class: int = 16 << 20,
    options: TrainingOptions = TrainingOptions(),
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training runs on the driver, on a deterministic sample of at most ``rows_per_class`` untruncated
    texts and ``bytes_per_class`` bytes per class. Texts are deduplicated. Labels that are null or
    have a null or unmatched ID are ignored, and a text with both labels is used for both classes.

    If only one class has examples, it is always predicted. With no examples, every score is 0.5.
    """
    sample = _sample_training_data(docs, labels, rows_per_class, bytes_per_class)
    blocks = list(iter_text_blocks(sample.to_batches(), BLOCK_BYTES))
    label_blocks = [block["toxic"].to_numpy().astype(np.int64) for block in blocks]
    return SubwordClassifier.fit(
        [block["text"] for block in blocks], label_blocks, options
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, where 0.5 or more means toxic.

    Scores depend only on the full text, so duplicate rows and null IDs get no special handling.
    A null or empty text scores the same as one with no informative subwords. Empty input produces
    empty output.
    """
    broadcast_model = broadcast_value(docs.sparkSession, model)
    return map_blocks(
        select_id_and_text(docs),
        lambda block: (
            block["doc_id"],
            broadcast_model.value.probabilities(block["text"]),
        ),
        "doc_id bigint, score double",
    )
