"""Batched CO2 lookups on aircraft, positions and rates made up for the test."""

from __future__ import annotations

import datetime

from aerolake.operators.requests import aircraft_co2_lookup

MIDNIGHT = 1700438400  # 2023-11-20T00:00:00Z


def test_flight_over_midnight_counts_on_both_days(spark):
    # Two hours before midnight and one after it, a report every five seconds.
    seconds = [MIDNIGHT + 5 * i for i in range(-1440, 720)]
    positions = spark.createDataFrame(
        [(f"4b1a2c_{s}.0", "4b1a2c", float(s), 47.4 + s % 7 / 10, 8.5) for s in seconds],
        "id string, icao string, timestamp double, lat double, lon double",
    )
    aircraft = spark.createDataFrame([("4b1a2c", "PC24"), ("3c65aa", None)], "icao string, type string")
    rates = spark.createDataFrame([("PC24", 150.0)], "aircraft_type string, galph double")
    asked = datetime.datetime(2023, 12, 4, tzinfo=datetime.timezone.utc)
    requests = spark.createDataFrame(
        [(i, asked, "co2", icao, day, None, None) for i, (icao, day) in enumerate(
            [("4b1a2c", "2023-11-19"), ("4b1a2c", "2023-11-20"), ("4b1a2c", "2023-11-21"), ("3c65aa", "2023-11-20")]
        )],
        "request_id long, requested_at timestamp, endpoint string, icao string, day string, num_results long, page long",
    )
    found = {r["request_id"]: (r["hours_flown"], r["co2"]) for r in aircraft_co2_lookup(requests, positions, aircraft, rates).collect()}
    tons_per_hour = 150.0 * 3.04 * 3.15 / 907.185
    assert found == {0: (2.0, round(2 * tons_per_hour, 2)), 1: (1.0, round(tons_per_hour, 2)), 2: (0.0, None), 3: (0.0, None)}
