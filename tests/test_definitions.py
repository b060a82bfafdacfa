"""Tests that each entry point with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from tallyhouse.__main__ import discover_entry_points
from tallyhouse.definitions import list_definition_names
from tests.comparison import assert_same_rows, expected_result


@pytest.mark.parametrize(
    "name", sorted(discover_entry_points().keys() & list_definition_names())
)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_result_matches_sql_definition(result, name, folder):
    assert_same_rows(result, expected_result(name, folder))
