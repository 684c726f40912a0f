"""The shared work folder and size-checked broadcasts."""

from __future__ import annotations

from starmart.session import broadcast_if_small, work_dir


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_work_dir_is_the_checkpoint_folder(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_broadcast_only_within_the_limit(spark):
    small = spark.range(5)
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(spark.range(50), max_rows=10))
    # A proven bound within the limit needs no count; one above it falls back to counting.
    assert _hinted(broadcast_if_small(small, max_rows=10, known_max_rows=8))
    assert _hinted(broadcast_if_small(small, max_rows=10, known_max_rows=1_000))
    assert not _hinted(broadcast_if_small(spark.range(50), max_rows=10, known_max_rows=1_000))
