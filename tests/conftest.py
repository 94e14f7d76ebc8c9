"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests import tiny_shop
from tests.awkward_shop import EdgeCaseShopGenerator
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseShopGenerator().tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), tiny_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
