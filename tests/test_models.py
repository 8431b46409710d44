"""The dwell model and the occupancy forecast, judged on made-up data and on held-out stays and days."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from lotstats.operators import dwell as D
from lotstats.operators import models as M
from lotstats.plans.forecast import backtest_occupancy, dwell_time_model, evaluate_dwell_model

FIRST = date(2024, 1, 1)
PROFILE = ("false", "12", "0", "true", "true")


def _stays(spark, rows):
    """Rows are (category, days, left)."""
    schema = ", ".join(f"{c} string" for c in D.PROFILE) + ", days int, left boolean"
    return spark.createDataFrame([(*PROFILE, *r) for r in rows], schema)


def test_predictions_follow_the_profile(spark):
    """Made-up stays: impounded vehicles leave after some 30 days, those of accidents after some 5."""
    rng = random.Random(1)
    typical = {"impound": 30, "accident": 5}
    stays = _stays(spark, [(c, max(1, round(rng.gauss(typical[c], 2))), True) for c in typical for _ in range(1000)])
    model = D.fit_dwell(stays)
    rows = {r.category: r for r in D.predict_dwell(model, _stays(spark, [(c, 1, True) for c in (*typical, "nocode")])).collect()}
    assert abs(rows["impound"].predicted_days - 30) <= 2 and abs(rows["accident"].predicted_days - 5) <= 1
    assert rows["accident"].predicted_days < rows["nocode"].predicted_days < rows["impound"].predicted_days  # falls back on all
    assert all(r.lower_days <= r.predicted_days <= r.upper_days for r in rows.values())


def test_vehicles_still_there_lengthen_the_prediction(spark):
    """Half of the vehicles leave on the third day; the others have been there for 200 days and haven't left."""
    gone = [("impound", 3, True)] * 400
    predict = lambda stays: D.fit_dwell(_stays(spark, stays)).filter("level = 0").first().upper_days
    assert predict(gone) <= 4 and predict(gone + [("impound", 200, False)] * 400) > 200


def test_hazards_count_exits_and_days(spark):
    """By hand: of four vehicles one leaves on each of the first two days, so the hazards are 1/4 and 1/3."""
    model = D.fit_dwell(_stays(spark, [("impound", 1, True), ("impound", 2, True)] + [("impound", 3, False)] * 2))
    assert model.filter("level = 0").first().lower_days == 1
    assert [D.days_until(D.np.array([[1 / 4, 1 / 3] + [0.1] * 15]), share).tolist() for share in (0.2, 0.3, 0.49, 0.51)] == [[1], [2], [2], [3]]
    assert [r.stays for r in model.orderBy("level").collect()] == [4] * (len(D.PROFILE) + 1)


def test_no_stays_no_model(spark):
    stays = _stays(spark, [("impound", 1, True)])
    assert D.fit_dwell(stays.limit(0)).count() == 0
    assert D.predict_dwell(D.fit_dwell(stays.limit(0)), stays).first().predicted_days is None


def test_dwell_model_beats_the_median_on_held_out_stays(spark, data_root):
    result = evaluate_dwell_model(spark, f"{data_root}/sf0.01").first()
    assert result.stays > 1000 and result.model_error < 0.75 * result.median_error
    assert result.within_range > 0.75
    assert dwell_time_model(spark, f"{data_root}/odd").filter("level = 0").count() == 1


def _counts(spark, value, days):
    rows = [(FIRST + timedelta(days=i), "impound", int(value(i, FIRST + timedelta(days=i)))) for i in range(days)]
    return spark.createDataFrame(rows, "date date, pickupcode string, quantity long")


def test_forecast_follows_trend_weekday_and_season(spark):
    """Made-up counts that rise slowly, are higher on Saturdays and swing by 200 over the year."""
    from math import pi, sin
    value = lambda i, d: 1000 + 0.5 * i + 20 * (d.weekday() == 5) + 200 * sin(2 * pi * d.timetuple().tm_yday / 365.25)
    counts, last = _counts(spark, value, 1500), FIRST + timedelta(days=1300)
    rows = M.forecast_occupancy(counts, last, 60).join(counts, ["date", "pickupcode"]).collect()
    assert len(rows) == 60
    assert max(abs(r.forecast_quantity - r.quantity) for r in rows) < 30  # without the season it would be off by 190
    assert all(r.lower <= r.forecast_quantity <= r.upper for r in rows)


def test_forecast_of_a_single_day_repeats_it(spark):
    rows = M.forecast_occupancy(_counts(spark, lambda i, d: 7, 1), FIRST, 3).collect()
    assert [(r.forecast_quantity, r.lower, r.upper) for r in rows] == [(7.0, 7.0, 7.0)] * 3
    assert M.forecast_occupancy(_counts(spark, lambda i, d: 7, 1).limit(0), FIRST, 3).count() == 0


def test_forecast_over_several_windows(spark, data_root):
    result = backtest_occupancy(spark, f"{data_root}/sf0.01").agg(F.avg("model_error"), F.avg("last_value_error"), F.avg("within_range"), F.count("*")).first()
    assert result[3] == 6 and result[0] < 1.1 * result[1]
    assert 0.7 < result[2] < 0.95
