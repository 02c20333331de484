from __future__ import annotations

import pytest

from airlake.schemas import COUNTRY_SCHEMA
from airlake.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "airlake-tests",
        {
            # Allow each task to fail once so that tests can exercise retries.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def countries(spark):
    return spark.sql("VALUES ('Aland', 'QA', 'QAA', '004', 'ISO 3166-2:QA')").toDF(
        *COUNTRY_SCHEMA.names
    )


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a table path that does not exist yet."""
    return str(tmp_path / "table")
