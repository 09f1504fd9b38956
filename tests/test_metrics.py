"""Previous-sample lookup across day boundaries, and counter rates on a
hand-built series with a restart."""

import datetime as dt

import pandas as pd

from clickpulse.operators.metrics import counter_rates, counter_resets, previous_sample
from clickpulse.schemas import METRIC_SAMPLES

T0 = dt.datetime(2026, 2, 1, 23, 59, 50)


def _samples(spark):
    # Samples made up for the test.
    rows = []
    # A counter crossing midnight, restarting right after it, then skipping a day.
    times = [T0, T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=10),
             T0 + dt.timedelta(seconds=15), T0 + dt.timedelta(days=2)]
    for t, v in zip(times, [10.0, 12.0, 3.0, 7.0, 9.0]):
        rows.append(("shop_events_sent_total", 1, "p-1", None, t, v))
    # A bucket series of another instance, with le set.
    for i, v in enumerate([1.0, 2.0, 2.0]):
        rows.append(("shop_processing_delay_ms_bucket", 1, "c-1", "+Inf", T0 + dt.timedelta(seconds=5 * i), v))
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_previous_sample_crosses_days(spark):
    got = previous_sample(_samples(spark)).toPandas()
    got = got.sort_values(["metric", "instance", "ts"])
    frame = _samples(spark).toPandas().sort_values(["metric", "instance", "ts"])
    frame["_prev"] = frame.groupby(["metric", "instance"]).value.shift()
    assert got._prev.fillna(-1).tolist() == frame._prev.fillna(-1).tolist()


def test_restart_counts_the_new_value(spark):
    rates = counter_rates(_samples(spark)).toPandas()
    sent = rates[rates.metric == "shop_events_sent_total"].set_index("tick_ms").rate
    # Deltas: +2 at 23:59:55, restart to 3 at 00:00:00 (counts 3), +4 at 00:00:05.
    midnight = int(pd.Timestamp("2026-02-02").timestamp() * 1000)
    assert sent[midnight] == (2 + 3) / 60
    assert sent[midnight + 30000] == (2 + 3 + 4) / 60
    resets = counter_resets(_samples(spark)).collect()
    assert [(r.metric, r.resets) for r in resets] == [("shop_events_sent_total", 1)]
