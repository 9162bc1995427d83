"""Tests for running jobs concurrently and serializing helpers for executors."""

import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle

from almanark.functions.fingerprint import canonical_texts
from almanark.operators.kdtree import nearest
from almanark.session import run_concurrently
from almanark.sources.service import LiveService


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark,
            [spark.range(5).count, lambda: sc.getLocalProperty("spark.jobGroup.id")],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [5, "nightly"]


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_task_helpers_deserialize_without_library_installed():
    serialized = cloudpickle.dumps(
        [canonical_texts, nearest, LiveService("https://service.invalid")]
    )
    unpickle_script = "import pickle, sys; sys.modules['almanark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=serialized,
        check=True,
        timeout=120,
    )
