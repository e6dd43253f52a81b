"""The size-checked broadcast and the shared work folder."""

from __future__ import annotations

from pluvio.session import bounded_broadcast, new_run_folder, shared_work_folder


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(5)
    assert _hinted(bounded_broadcast(small, max_rows=5))
    assert not _hinted(bounded_broadcast(small, max_rows=4))


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_work_folder(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
