"""Spark session setup with default configuration tuned for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving runtime SQL settings from ``conf``, spark-submit or the cluster."""
    spark_conf = (
        SparkConf()
        .setAppName("duebook")
        .setAll([*_STARTUP_CONFIG.items(), *(conf or {}).items()])
    )
    if master:
        spark_conf.setMaster(master)
    spark = SparkSession.builder.config(conf=spark_conf).getOrCreate()
    _apply_config_defaults(spark, _DEFAULT_RUNTIME_CONFIG)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    applied_keys = _apply_config_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
