"""Properties of the fit on generated panels."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens.operators import fit, panel
from tests.panels import RAW_SCHEMA

T0 = dt.datetime(2024, 1, 1)

# Generated, made-up observations: a few products, prices and demands.
observation = st.tuples(
    st.sampled_from(["p", "q", "r"]),
    st.sampled_from([1.0, 2.5, 4.0, 9.99, 20.0]),
    st.integers(min_value=1, max_value=50),
)


def _frame(spark, rows, scale=1.0):
    return spark.createDataFrame(
        [(i, p, "c", repr(price * scale), str(q), "m", T0, T0) for i, (p, price, q) in enumerate(rows)],
        RAW_SCHEMA,
    )


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(observation, min_size=12, max_size=80), st.integers(1, 6), st.randoms())
def test_fit_invariants(spark, rows, partitions, rnd):
    base = fit.estimate_products(panel.clean_observations(_frame(spark, rows)))
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    moved = fit.estimate_products(
        panel.clean_observations(_frame(spark, shuffled).repartition(partitions))
    )
    scaled = fit.estimate_products(panel.clean_observations(_frame(spark, rows, scale=8.0)))
    a = {r["product"]: r for r in base.collect()}
    b = {r["product"]: r for r in moved.collect()}
    c = {r["product"]: r for r in scaled.collect()}
    assert set(a) == set(b) == set(c)
    for product, r in a.items():
        for other in (b[product], c[product]):
            assert abs(r["elasticity"] - other["elasticity"]) <= 1e-4
            assert r["n"] == other["n"]
            assert r["category"] == other["category"]
        # Means may differ by one rounding unit with summation order.
        assert abs(r["avg_price"] - b[product]["avg_price"]) <= 0.01
        assert abs(r["avg_demand"] - b[product]["avg_demand"]) <= 0.01
        assert r["ci95_low"] <= r["elasticity"] <= r["ci95_high"]
        assert not r["reliable"] or r["well_fit"]
