"""Revenue concentration against a brute-force sort, including ties and empty input."""

import math
import random

import pytest

from questlog.operators import analytics

# Made-up per-player revenues.
CASES = [
    [5.0] * 10,
    [1.0, 2.0, 3.0],
    [0.99] * 7 + [2.97, 100.0],
    [],
    [0.0, 0.0],
    [random.Random(3).choice([0.99, 1.99, 2.987, 50.0]) for _ in range(250)],
    [random.Random(5).lognormvariate(1.0, 2.0) for _ in range(400)],
]


def brute_force(values):
    paying = sorted((v for v in values if v > 0), reverse=True)
    if not paying:
        return 0, None, None
    total = sum(paying)

    def share(fraction):
        return sum(paying[: math.ceil(len(paying) * fraction)]) / total

    return len(paying), share(0.01), share(0.10)


@pytest.mark.parametrize("values", CASES)
def test_matches_brute_force(spark, values):
    rows = [(str(i), "DE", v) for i, v in enumerate(values)]
    ltv = spark.createDataFrame(rows, "user_id string, country string, revenue_usd double")
    got = analytics.revenue_concentration(ltv).first()
    buyers, top1, top10 = brute_force(values)
    assert got["buyers"] == buyers
    for have, want in ((got["top1_share"], top1), (got["top10_share"], top10)):
        assert (have is None and want is None) or have == pytest.approx(want, rel=1e-9)
