import os

import pytest

from boxframe.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with a DST transition in the data's range to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the generated sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def default_output(monkeypatch, output):
    """Patch and return the scratch directory that a job uses when no output path is given."""
    monkeypatch.setattr(
        "boxframe.sources.job_output.scratch_folder",
        lambda spark, purpose: f"file:{output}",
    )
    return output


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings, and restore the original values on teardown."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
