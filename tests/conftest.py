import pytest
from cartlens.plans.publishing import Outputs
from cartlens.session import temporary_settings
from tests.awkward import generate_edge_case_exports, write_exports
from tests.support import data_dir, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        generate_edge_case_exports(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def exports_dir(request):
    """Parametrize over the sample and edge-case export directories. The latter uses ``as_if_large``."""
    if request.param == "sample":
        return data_dir("sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def outputs(tmp_path):
    return Outputs(str(tmp_path / "outputs"))
