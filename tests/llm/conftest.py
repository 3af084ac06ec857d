import pytest

from hitboard import tuning


@pytest.fixture
def large_plans(set_limit):
    """Force the large-table plans: no table qualifies for broadcast, and keys with few rows count as hot keys."""
    set_limit(tuning.BROADCAST_BYTES, 0)
    set_limit(tuning.SMALL_GRAPH_EDGES, 20)
    set_limit(tuning.TASK_ROWS, 200)
    set_limit(tuning.STRIPE_ROWS, 20)
