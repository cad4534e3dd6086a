import pytest

from marketlens.session import build_session
from marketlens.sources.store import TableStore
from tests.awkward import EDGE_CASE_TABLES
from tests.support import (
    Dataset,
    write_shuffled_copy,
    get_sample_dir,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # DST transitions in this zone skip midnight, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small():
    return Dataset(get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def sample():
    return Dataset(get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def reshuffled_sample(sample, tmp_path_factory):
    return Dataset(write_shuffled_copy(sample, tmp_path_factory.mktemp("reshuffled")))


@pytest.fixture(scope="session")
def large():
    return Dataset(get_sample_dir("sf0.1"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Dataset(
        write_data_folder(tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(write_data_folder(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
