"""Tests for Spark session configuration and concurrent step execution."""

import threading

import pytest

from crashworks.session import (
    DEFAULT_SPARK_CONF,
    create_session,
    run_concurrently,
    temporary_settings,
)


def test_create_session_applies_defaults_without_overriding_existing_settings(spark):
    threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    assert create_session() is spark
    assert spark.conf.get(threshold_key) == DEFAULT_SPARK_CONF[threshold_key]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Chicago"


def test_temporary_settings_are_reverted_on_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(spark, [fail, lambda: results.append(failure_event.wait(10))])
    assert results == [True]
