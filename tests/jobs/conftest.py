import pytest

from tests.conftest import BUILT


@pytest.fixture(autouse=True)
def large_table_ways(request):
    """Force every job to use its large-table code paths on the generated edge-case tables."""
    if request.node.callspec.params.get("data_dir") == BUILT:
        request.getfixturevalue("no_broadcast")
