import os
import tempfile

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

# Each example runs Spark jobs: fewer examples, no per-example deadline.
settings.register_profile("spark", max_examples=40, deadline=None)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledeworks-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledeworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def tmp(tmp_path):
    return str(tmp_path)


def one_column(spark, values, fn, schema="s string"):
    """Apply a Column function to a one-column DataFrame of ``values``."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]
