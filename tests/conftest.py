"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from duebook.sources.datamart import Datamart
from tests.support import made_up_book
from tests.support.rows import write_tables
from tests.support.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), made_up_book.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


@pytest.fixture(scope="module")
def selected_cases(request):
    """Return the parameters of the requesting module's tests that are selected to run."""
    tests = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params for item in tests if hasattr(item, "callspec")]
