"""Proportional-hazards regression against the partial likelihood written out patient by patient."""

import numpy as np
import pytest

from clinlake import jobs
from clinlake.operators import hazards

ROWS = "day long, event int, a double, b double"


def direct(rows, weights):
    """Gradient and information, with the risk set of every event looked up anew."""
    day, event, x = rows[:, 0], rows[:, 1], rows[:, 2:]
    slope, bend = np.zeros(x.shape[1]), np.zeros((x.shape[1],) * 2)
    for t, own in zip(day[event == 1], x[event == 1]):
        at_risk = x[day >= t]
        w = np.exp(at_risk @ weights)
        mean = w @ at_risk / w.sum()
        slope += own - mean
        bend += (at_risk.T * w) @ at_risk / w.sum() - np.outer(mean, mean)
    return slope, bend


def fit(spark, rows):
    return hazards.proportional_hazards(spark.createDataFrame([(int(d), int(e), float(a), float(b)) for d, e, a, b in rows], ROWS), ("a", "b")).toPandas()


def test_estimates_maximise_the_partial_likelihood(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(50, 9, 400), rng.integers(0, 2, 400)
    day = np.floor(rng.exponential(60 / np.exp(0.05 * (a - 50) - 0.7 * b)))  # many ties
    rows = np.column_stack([np.minimum(day, 70), day <= 70, a, b])
    found = fit(spark, rows)
    slope, bend = direct(rows, found["coefficient"].to_numpy())
    assert np.abs(slope).max() < 1e-4
    np.testing.assert_allclose(found["std_error"], np.sqrt(np.diag(np.linalg.inv(bend))), rtol=1e-6)
    np.testing.assert_allclose(found["hazard_ratio"], np.exp(found["coefficient"]))
    np.testing.assert_allclose(found["coefficient"], [0.05, -0.7], atol=0.3)
    assert set(found["n_patients"]) == {400} and set(found["n_events"]) == {int((day <= 70).sum())}


@pytest.mark.parametrize("rows", [
    [], [(3, 0, 1, 2), (4, 0, 2, 1)],                                # nobody, no event
    [(k, 1, k % 3, 5) for k in range(9)],                            # constant
    [(k, 1, k % 3, 2 * (k % 3)) for k in range(9)],                  # one follows from the other
    [(k, 1, -k, k * k % 5) for k in range(9)],                       # the highest value always leaves first
], ids=["empty", "no event", "constant", "collinear", "separated"])
def test_no_estimates_without_a_single_maximum(spark, rows):
    found = fit(spark, rows)
    assert found[["coefficient", "std_error", "hazard_ratio"]].isna().all().all() and len(found) == 2


def test_progression_risk_counts_the_cohort(spark, sf001):
    found = jobs.progression_risk(spark, sf001).collect()
    curve = jobs.progression_curve(spark, sf001).toPandas()
    assert [r.covariate for r in found] == ["age", "male", "diseases", "drugs"]
    assert 0 < found[0].n_patients <= curve[["n_events", "n_censored"]].sum().sum() and found[0].n_events <= curve["n_events"].sum()
