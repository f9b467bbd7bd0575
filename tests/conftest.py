"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timezone

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="coinstream-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("coinstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def normalize(value):
    """Make Spark and pyarrow values comparable: UTC-naive times, rounded floats."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_set(records, columns):
    return sorted((tuple(normalize(r[c]) for c in columns) for r in records), key=repr)


def spark_set(df, columns):
    return as_set([r.asDict() for r in df.collect()], columns)
