import random

import pytest

from fairtally.plans.graph import connected_components
from fairtally.plans.limits import SORT_ROWS
from tests.support import LONG_MAX, LONG_MIN, frame, settings


@pytest.mark.parametrize("task_rows", [1 << 18, 25])
def test_connected_components_of_chain_star_and_pairs(spark, task_rows):
    chain = random.Random(1).sample(range(1000), 80)
    star = range(1960, 2040)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in star)]
    edges += [(LONG_MAX, LONG_MIN), (5000, 5001), (5001, 5000)]
    with settings(spark, {SORT_ROWS.setting: task_rows}):
        actual = dict(
            connected_components(
                frame(spark, edges, "node bigint, other bigint")
            ).collect()
        )
    components = chain, star, (LONG_MAX, LONG_MIN), (5000, 5001)
    assert actual == {
        node: min(component) for component in components for node in component
    }
