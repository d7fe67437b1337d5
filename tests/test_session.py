import pytest

from terrace.session import default_settings, temporary_settings

SET = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.minPartitionNum"


def test_temporary_settings_restores_session_config_after_error(spark):
    with pytest.raises(KeyError), temporary_settings(spark, {SET: 3, UNSET: 3}):
        assert spark.conf.get(SET) == spark.conf.get(UNSET) == "3"
        raise KeyError
    assert (spark.conf.get(SET), spark.conf.get(UNSET, None)) == ("8", None)


def test_default_settings_does_not_override_session_config(spark):
    with default_settings(spark, {SET: 3, UNSET: 3}):
        assert (spark.conf.get(SET), spark.conf.get(UNSET)) == ("8", "3")
