import pytest

from stopclock.session import DEFAULT_SPARK_CONF, run_concurrently, apply_default_conf


def test_default_conf_does_not_override_session_settings(spark):
    overridden_key, *unset_keys = DEFAULT_SPARK_CONF
    session = spark.newSession()
    for key in unset_keys:
        session.conf.unset(key)
    session.conf.set(overridden_key, "1")
    assert [
        apply_default_conf(session).conf.get(key) for key in DEFAULT_SPARK_CONF
    ] == ["1", *map(DEFAULT_SPARK_CONF.get, unset_keys)]


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
