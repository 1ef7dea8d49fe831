"""Properties that hold for any input: score identities, ensemble bounds, partition independence."""

import datetime as dt
import math
import os

import numpy as np

from hubcast.functions.levels import STANDARD_LEVELS
from hubcast.operators import  scoring
from hubcast.sources.hub_tables import table

from compare import assert_same, spark_rows

JOINED = "model_id string, origin_date date, target string, horizon int, target_end_date date, location string, " \
         "level double, value double, truth double"


def random_units(n_units, seed):
    """Non-crossing 23-level forecasts with a truth each, from a seeded generator."""
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(n_units):
        centre, spread = rng.uniform(0, 500), rng.uniform(0.1, 200)
        values = np.sort(rng.normal(centre, spread, len(STANDARD_LEVELS)))
        truth = float(rng.normal(centre, spread * 1.5))
        day = dt.date(2025, 1, 5) + dt.timedelta(days=7 * (u % 20))
        for level, value in zip(STANDARD_LEVELS, values):
            rows.append((f"t-m{u // 20}", dt.date(2025, 1, 1), "ILI incidence", 1, day, "DE", level, float(value),
                         truth))
    return rows


def test_interval_score_is_the_sum_of_its_non_negative_parts(spark):
    scores = scoring.weighted_interval_score(spark.createDataFrame(random_units(400, seed=11), JOINED)).collect()
    assert len(scores) == 400
    for r in scores:
        assert min(r.dispersion, r.underprediction, r.overprediction) >= -1e-9
        parts = r.dispersion + r.underprediction + r.overprediction
        assert math.isclose(r.interval_score, parts, rel_tol=1e-9, abs_tol=1e-9)
        assert r.ae_median >= 0


def test_interval_score_equals_paired_interval_form(spark):
    rows = random_units(50, seed=5)
    scores = {(r.model_id, r.target_end_date): r.interval_score for r in
              scoring.weighted_interval_score(spark.createDataFrame(rows, JOINED)).collect()}
    units = {}
    for r in rows:
        units.setdefault((r[0], r[4]), []).append((r[6], r[7], r[8]))
    for key, qs in units.items():
        q = dict((round(lv, 6), v) for lv, v, _ in qs)
        y = qs[0][2]
        total = 0.5 * abs(y - q[0.5])
        pairs = [lv for lv in q if lv < 0.5]
        for lo in pairs:
            alpha = 2 * lo
            left, right = q[lo], q[round(1 - lo, 6)]
            total += alpha / 2 * ((right - left) + 2 / alpha * max(left - y, 0) + 2 / alpha * max(y - right, 0))
        assert math.isclose(scores[key], total / (len(pairs) + 0.5), rel_tol=1e-9, abs_tol=1e-9)


def test_leaderboard_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    forecasts, truth = table(spark, folder, "model_output"), table(spark, folder, "target_truth")
    one = spark_rows(scoring.leaderboard(forecasts.repartition(3), truth.repartition(2)))
    other = spark_rows(scoring.leaderboard(forecasts.repartition(17, "location"), truth.coalesce(1)))
    assert len(one) > 0
    assert_same(one, other)
