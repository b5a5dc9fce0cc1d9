"""Tests that annotation jobs produce the same output after executor loss."""

import pytest
from locusflow.queries.structural import annotate_structural_variants
from tests.lost_outputs import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("job", [annotate_structural_variants])
def test_output_is_unchanged_after_shuffle_loss(spark, data_folder, job):
    assert_recovers_from_shuffle_loss(spark, job, str(data_folder / "sf0.001"))
