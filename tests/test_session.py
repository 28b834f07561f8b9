"""Test that concurrent jobs do not overwrite each other's local properties or session config."""

from functools import partial
from threading import Barrier

from macroloom.session import run_concurrently, setting


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_job(label):
        sc.setLocalProperty("label", label)
        barrier.wait()
        return sc.getLocalProperty("label")

    assert run_concurrently(spark, partial(run_job, "a"), partial(run_job, "b")) == [
        "a",
        "b",
    ]


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    first_ctx = setting(spark, conf_key, "7")
    second_ctx = setting(spark, conf_key, "7")
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        active_value = spark.conf.get(conf_key)
    assert (active_value, spark.conf.get(conf_key)) == ("7", original_value)
