"""Tests for the tuning that makes small-file reads scale with total size, not file count."""

from locusflow.runtime.tuning import tuned


def test_tuning_preserves_user_settings_and_restores_session_config(spark_with):
    user_set_key = "spark.sql.codegen.hugeMethodLimit"
    unset_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark_with({user_set_key: "12345"})
    with tuned(session):
        with tuned(session):
            assert session.conf.get(user_set_key) == "12345"
        assert session.conf.get(unset_key, None) is not None
    assert (session.conf.get(user_set_key), session.conf.get(unset_key, None)) == (
        "12345",
        None,
    )
