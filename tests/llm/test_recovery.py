"""Test that operators whose tasks pack, merge or number rows are unaffected by executor loss."""

import pytest

from locusflow.llm import queries
from tests.lost_outputs import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "name",
    [
        "embedding_neighbours",
        "repeated_passages",
        "near_duplicate_components",
        "language_predictions",
        "secret_findings",
        "source_mix",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_folder, name):
    assert_recovers_from_shuffle_loss(
        spark, getattr(queries, name), str(data_folder / "sf0.001")
    )
