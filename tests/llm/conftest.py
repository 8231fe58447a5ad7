import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def data_dir_of():
    return data_dir
