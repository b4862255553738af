"""Event times worked out by hand. All values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logsieve.functions.columns import parse_event_time

MOMENT = dt.datetime(2026, 11, 1, 23, 20, 9, 914000, tzinfo=dt.timezone.utc)
CASES = {
    "2026-11-01T23:20:09.914Z": MOMENT, "2026-11-02 00:20:09.914000+01:00": MOMENT, "2026-11-01 23:20:09.914": MOMENT,
    str(int(MOMENT.timestamp() * 1000)): MOMENT, f"000{int(MOMENT.timestamp() * 1000)}": MOMENT,
    f"{int(MOMENT.timestamp() * 1000)}\n": None, "2026-11-01T23:20:09.914Z\n": None, "not-a-time": None, "": None,
    "9" * 18: None, "9" * 40: None, "-5": None, None: None,
}


def test_event_times(spark):
    rows = spark.createDataFrame([(t,) for t in CASES], "t string")
    found = {r.t: r.ms for r in rows.select("t", F.unix_millis(parse_event_time(F.col("t"))).alias("ms")).collect()}
    assert found == {t: moment and int(moment.timestamp() * 1000) for t, moment in CASES.items()}
    long = spark.createDataFrame([("1793577609914000",)], "t string").select(F.unix_millis(parse_event_time(F.col("t"))))
    assert long.first()[0] == 1793577609914000
