"""Fault injection helpers that simulate node failure by crashing a job or dropping its intermediate data."""

from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner, name, when=lambda *args: True, after=False):
    """Inject a failure into the calls of ``owner.name`` that match ``when``, and assert that the block raises it.

    The error is raised before the original call runs, or after it if ``after`` is true.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def drop_shuffle_and_cache_blocks(spark):
    """Drop all shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
