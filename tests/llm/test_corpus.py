from unittest import mock

from landfall import runtime
from landfall.llm import corpus


def count_full_gcs(spark):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    full_gc_names = ("PS MarkSweep", "G1 Old Generation")
    return sum(
        bean.getCollectionCount()
        for bean in collectors
        if bean.getName() in full_gc_names
    )


def driver(master):
    """Return a mock session and its JVM runtime, whose heap shrinks to 100 bytes after GC."""
    session = mock.Mock()
    session.sparkContext.master = master
    jvm_runtime = session._jvm.java.lang.Runtime.getRuntime()
    jvm_runtime.gc.side_effect = lambda: jvm_runtime.totalMemory.configure_mock(
        return_value=100
    )
    return session, jvm_runtime


def test_materializing_releases_driver_memory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(runtime, "_heap_after_release", 0, raising=False)
    gc_count_before = count_full_gcs(spark)

    materialized_df = corpus.stored(spark.range(3))

    assert count_full_gcs(spark) > gc_count_before
    assert materialized_df.count() == 3


def test_gc_runs_only_after_heap_growth_and_never_in_local_mode(monkeypatch):
    monkeypatch.setattr(runtime, "_heap_after_release", 0)
    monkeypatch.setattr(runtime, "_trim_native_memory", mock.Mock())
    for master, expected in (("local[2]", [0, 0, 0, 0]), ("yarn", [1, 1, 2, 2])):
        (session, jvm_runtime), gc_counts = driver(master), []
        for heap_size in (300, 100, 150, 100):
            jvm_runtime.totalMemory.return_value = heap_size
            runtime.release_driver_memory(session)
            gc_counts.append(jvm_runtime.gc.call_count)

        assert gc_counts == expected
