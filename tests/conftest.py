"""Fixtures shared by all tests."""

import pytest

from modelkeel.operators.core.frames import create_literal_table
from modelkeel.plans.catalog import named_queries
from tests import brute_force
from tests.rough_tables import write_fuzzed_tables
from tests.support import data_folder, local_session, records, write_standard_table


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory):
    return write_fuzzed_tables(data_folder("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples, or scalars for a single column."""
    return lambda schema, rows: create_literal_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def checked_query(spark, tmp_path):
    """Run a named query on test-supplied standard tables and apply its brute-force check."""

    def run_and_check(name, **tables):
        for table, rows in tables.items():
            write_standard_table(tmp_path, table, rows)
        result = records(named_queries()[name](spark, str(tmp_path)))
        getattr(brute_force, name)(result, str(tmp_path))
        return result

    return run_and_check
