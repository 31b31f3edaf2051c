"""SparkSession creation, configuration and caching helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can need more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a class loader per session, each streaming query recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_CACHE_SETTINGS = {
    # Allow AQE to coalesce or split the partitions of the last shuffle before the cache.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A cached batch is read too few times to justify the compression overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Per session and config key: the original value, followed by active overrides from oldest to newest.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = Lock()


def build_session(
    app_name: str = "meterlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides.

    The master and resource sizing are left to ``spark-submit``.
    """
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, normally the number of tasks needed to use all cores."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings for actions run inside the context.

    Contexts may overlap, for example across concurrent streaming jobs. The most recent active
    override takes precedence, and the last context to exit restores the original value.
    """
    override_id = object()
    with _settings_lock:
        for key, value in settings.items():
            _setting_overrides.setdefault(
                (spark, key), {spark: spark.conf.get(key, None)}
            )[override_id] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _restore_setting(spark, key, override_id)


def _restore_setting(spark: SparkSession, key: str, override_id: object) -> None:
    del _setting_overrides[spark, key][override_id]
    *earlier_values, latest_value = _setting_overrides[spark, key].values()
    if not earlier_values:
        del _setting_overrides[spark, key]
    if latest_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
