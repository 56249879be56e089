import pytest

from cartlake.lakehouse import Lakehouse
from cartlake.storage.files import Folder
from tests.odd_data import write_sample_with_edge_cases
from tests.support import start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_sample(tmp_path_factory) -> str:
    """Return a data folder with the smallest sample plus ties, duplicates and missing values."""
    return write_sample_with_edge_cases(tmp_path_factory.mktemp("sample"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))
