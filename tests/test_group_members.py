"""Similar members of groups and their sums, against plain Python."""

import numpy as np
import pytest

from quarry.operators import recommend
from tests.test_local_sums import exchanged, ratings


@pytest.fixture(scope="module")
def above():
    """Made-up values of 30 entities over 12 groups; entity 3 is 0."""
    draw = np.random.default_rng(8)
    return {(g, e): float(draw.normal() * (e != 3)) for g in range(12) for e in range(30) if draw.random() < 0.5}


def similar(above, wanted, k):
    """Ranked members of each wanted group, as number, similarity and value."""
    norm = {e: sum(v * v for (_, f), v in above.items() if f == e) ** 0.5 for e in range(30)}
    found = {}
    for t, g in wanted:
        near = []
        for e in range(30):
            if (g, e) in above and norm[t] * norm[e] > 0:
                sim = sum(v * above[x, e] for (x, f), v in above.items() if f == t and (x, e) in above) / norm[t] / norm[e]
                if round(sim, 9) > 0:
                    near.append((-round(sim, 9), e, above[g, e]))
        found[t, g] = [(e, -s, a) for s, e, a in sorted(near)[:k]]
    return found


def test_neighbours_are_added_up_before_they_leave(spark, capsys):
    table = ratings(spark)
    recommend.neighbour_predictions(table, table, "user_id").explain()
    assert "_neighbor#" not in capsys.readouterr().out
