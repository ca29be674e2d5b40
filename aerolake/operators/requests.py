"""Batched lookup requests: validation, pages, statistics and CO2 answers.

Keyed lookups are answered many at a time by joining a DataFrame of requests with
the served tables, so one job serves a whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import parse_day_text, utc_day
from aerolake.operators.aircraft import aircraft_statistics
from aerolake.operators.emissions import aircraft_day_co2
from aerolake.operators.paging import global_rank, page_requests

ENDPOINTS = ("positions", "statistics", "co2", "aircraft", "aircraft_details")
KEYED_ENDPOINTS = ("positions", "statistics", "co2")
PAGED_ENDPOINTS = ("positions", "aircraft", "aircraft_details")


def request_validation(requests: DataFrame) -> DataFrame:
    """Each request with ``valid`` and the first failing check as ``reason``."""
    endpoint = F.col("endpoint")
    icao_missing = F.col("icao").isNull() | (F.col("icao") == "")
    bad_paging = (
        F.col("num_results").isNull() | F.col("page").isNull() | (F.col("num_results") < 0) | (F.col("page") < 0)
    )
    reason = (
        F.when(~F.coalesce(endpoint.isin(*ENDPOINTS), F.lit(False)), F.lit("unknown_endpoint"))
        .when(endpoint.isin(*KEYED_ENDPOINTS) & icao_missing, F.lit("missing_icao"))
        .when((endpoint == "co2") & parse_day_text(F.col("day")).isNull(), F.lit("bad_day"))
        .when(endpoint.isin(*PAGED_ENDPOINTS) & bad_paging, F.lit("bad_paging"))
    )
    return requests.select("request_id", "endpoint", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    checked = request_validation(requests).filter("valid").select("request_id")
    return requests.filter(F.col("endpoint") == endpoint).join(checked, "request_id", "left_semi")


def _list_pages(requests: DataFrame, listing: DataFrame, order: list, columns: list) -> DataFrame:
    ranked = global_rank(listing, order)
    size = ranked.agg(F.coalesce(F.max("rank"), F.lit(0))).scalar()
    wanted = page_requests(requests.select("request_id", "num_results", "page"), size)
    return wanted.join(ranked, "rank").select("request_id", "rank", *columns)


def aircraft_list_pages(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Pages of the served aircraft list, ordered by icao (byte order), NULLs last."""
    order = [F.asc_nulls_last(c) for c in ("icao", "registration", "type", "owner", "manufacturer", "model")]
    return _list_pages(
        valid_requests(requests, "aircraft"), served, order, ["icao", "registration", "type"]
    )


def aircraft_details_pages(requests: DataFrame, details: DataFrame) -> DataFrame:
    """Pages of the enriched list of observed aircraft, ordered by icao."""
    cols = ["icao", "registration", "type", "owner", "manufacturer", "model"]
    return _list_pages(
        valid_requests(requests, "aircraft_details"), details, [F.asc_nulls_last(c) for c in cols], cols
    )


def aircraft_positions_pages(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Pages of one aircraft's track in time order, for every track request.

    Only requested aircraft are ranked. The rank within a track is its global rank
    in (icao, timestamp, id) order minus the track's first global rank, so a very
    long track is still spread over many tasks.
    """
    wanted = valid_requests(requests, "positions")
    keys = wanted.select("icao").distinct()
    tracks = positions.select("icao", "timestamp", "lat", "lon", "id").join(keys, "icao", "left_semi")
    ranked = global_rank(
        tracks, [F.asc("icao"), F.asc_nulls_last("timestamp"), F.asc("id")], name="_g"
    )
    firsts = ranked.groupBy("icao").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_len"))
    local = ranked.join(firsts, "icao").withColumn("rank", F.col("_g") - F.col("_first") + 1)
    pages = page_requests(
        wanted.select("request_id", "icao", "num_results", "page").join(firsts, "icao"), F.col("_len")
    )
    return pages.select("request_id", "icao", "rank").join(local, ["icao", "rank"]).select(
        "request_id", "rank", "icao", "timestamp", "lat", "lon"
    )


def aircraft_statistics_lookup(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """One answer per statistics request; unknown aircraft get 0, 0, false. Only reports of requested aircraft are aggregated."""
    wanted = valid_requests(requests, "statistics").select("request_id", "icao")
    stats = aircraft_statistics(obs.join(wanted.select(F.col("icao").alias("hex")).distinct(), "hex", "left_semi"))
    joined = wanted.join(stats.withColumn("_known", F.lit(True)), "icao", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.select(
        "request_id",
        "icao",
        F.when(known, F.col("max_altitude_baro")).otherwise(F.lit(0.0)).alias("max_altitude_baro"),
        F.when(known, F.col("max_ground_speed")).otherwise(F.lit(0.0)).alias("max_ground_speed"),
        F.when(known, F.col("had_emergency")).otherwise(F.lit(False)).alias("had_emergency"),
    )


def co2_request_keys(requests: DataFrame) -> DataFrame:
    """Valid CO2 requests with their day parsed: request_id, icao, day."""
    return valid_requests(requests, "co2").select(
        "request_id", "icao", parse_day_text(F.col("day")).alias("day")
    )


def aircraft_co2_lookup(
    requests: DataFrame, positions: DataFrame, served_aircraft: DataFrame, rates: DataFrame
) -> DataFrame:
    """One answer per CO2 request; idle days and unknown aircraft give 0.0 hours and no CO2.

    Only positions of requested (icao, day) keys are counted.
    """
    keys = co2_request_keys(requests)
    wanted = positions.withColumn("_day", utc_day(F.col("timestamp"))).join(
        keys.select("icao", F.col("day").alias("_day")).distinct(), ["icao", "_day"], "left_semi"
    )
    day_co2 = aircraft_day_co2(wanted.drop("_day"), served_aircraft, rates)
    joined = keys.join(day_co2, ["icao", "day"], "left")
    return joined.select(
        "request_id", "icao", "day", F.coalesce("hours_flown", F.lit(0.0)).alias("hours_flown"), "co2"
    )


def positions_on_day(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """Served positions of each requested (icao, day), by the half-open UTC midnight range."""
    keys = (
        requests.filter(
            (F.col("endpoint") == "co2") & F.col("icao").isNotNull() & (F.col("icao") != "")
        )
        .select("icao", parse_day_text(F.col("day")).alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    dated = positions.withColumn("day", utc_day(F.col("timestamp")))
    return dated.join(keys, ["icao", "day"], "left_semi").select("icao", "day", "id", "timestamp", "lat", "lon")
