import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from almanark.plans.warehouse import Warehouse
from almanark.session import RECOMMENDED_SETTINGS
from almanark.sources.scratch import CHECKPOINT_SETTING
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def plain_spark(spark):
    """Return a session without the recommended settings, simulating a caller-provided session."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    return builders.write_input_tables(
        folder,
        awkward.generate_raw_rows(),
        awkward.pages(),
        awkward.LOOKUP_ROWS,
        awkward.REGISTER_ROWS,
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return builders.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def reads(spark, monkeypatch):
    """Record the input files of subsequent Spark actions, as one space-separated string per action."""
    input_files_per_action = []

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            input_files_per_action.append(" ".join(get_df(self).inputFiles()))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), method_name, lambda df: df)
    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return input_files_per_action
