"""One job per query: each takes a session and the folder holding the tables.

Jobs read the named Parquet tables, compose operators, sources and sinks, and return
a lazy DataFrame (jobs that load tables write them under the session's shared work
folder and return what they wrote, read back).
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import utc_day
from aerolake.operators import aircraft as ac
from aerolake.operators.category_model import categorize, fit_category_model, profile_features
from aerolake.operators import airfields as fd
from aerolake.operators import airframes as af
from aerolake.operators import area as ar
from aerolake.operators import emissions as em
from aerolake.operators import encounters as en
from aerolake.operators import files as fl
from aerolake.operators import maps as mp
from aerolake.operators import observations as ob
from aerolake.operators import privacy as pr
from aerolake.operators import quality as qu
from aerolake.operators import reconciliation as rc
from aerolake.operators import registry as rg
from aerolake.operators import requests as rq
from aerolake.operators import simplify as sl
from aerolake.operators import snapshots as sn
from aerolake.operators import tracks as tr
from aerolake.operators import traffic as tf
from aerolake.operators import turnover as to
from aerolake.operators.fuel import clean_fuel_rates as _clean_fuel_rates
from aerolake.operators.fuel import latest_fuel_rates
from aerolake.operators.fuel_model import complete_emissions, fit_fuel_model, known_rates
from aerolake.plans import pipelines as pl
from aerolake.plans.history_load import load_backlog
from aerolake.runtime import ensure_checkpoint_dir, new_run_dir
from aerolake.sinks import tables as st
from aerolake.sinks.csv import read_csv_table, write_csv_table
from aerolake.sources import tables as tb
from aerolake.sources.fuel import read_fuel_rates as _read_fuel_rates
from aerolake.sources.listing import listing_links as _listing_links
from aerolake.sources.landing import land_from_table
from aerolake.sources.registry import read_registry as _read_registry
from aerolake.sources.registry import skipped_line_counts
from aerolake.sources.snapshots import FEED_FIELDS

# US gallons per hour assumed when no aircraft at all has a known rate.
DEFAULT_FUEL_RATE = 800.0

# ---------------------------------------------------------------------------
# Shared derived tables.


def _clean_registry(spark, root) -> DataFrame:
    return rg.clean_registry(_read_registry(tb.registry_lines(spark, root)))


def _registry_state(spark, root) -> DataFrame:
    return rg.registry_state(_clean_registry(spark, root))


def _fuel_rates(spark, root) -> DataFrame:
    return latest_fuel_rates(_clean_fuel_rates(_read_fuel_rates(tb.fuel_docs(spark, root))))


def _obs(spark, root) -> DataFrame:
    return tb.observations(spark, root)


# ---------------------------------------------------------------------------
# Aircraft identity and statistics.


def distinct_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (address, registration, type) triples seen in the history, with report counts."""
    return ac.distinct_aircraft(_obs(spark, root))


def first_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """One identity row per address: registration and type of its first report in file order."""
    return ac.first_aircraft(_obs(spark, root))


def aircraft_statistics_all(spark: SparkSession, root: str) -> DataFrame:
    """Per address over the whole history: top altitude, top ground speed, any emergency."""
    return ac.aircraft_statistics(_obs(spark, root))


def daily_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per address and UTC day: the statistics plus hours flown from distinct report instants."""
    return ac.daily_statistics(_obs(spark, root))


def period_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics rolled up into ISO weeks."""
    return ac.period_statistics(ac.daily_statistics(_obs(spark, root)))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Timed reports per address and batch day (the file's date folder), as the gold load counts them."""
    return ob.daily_counts(_obs(spark, root))


def registration_changes(spark: SparkSession, root: str) -> DataFrame:
    """Registration/type combinations of addresses whose registration or type changes."""
    return ac.registration_changes(_obs(spark, root))


def enrich_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Observed aircraft with owner, manufacturer and model from the current registry."""
    return ac.enrich_aircraft(ac.first_aircraft(_obs(spark, root)), _registry_state(spark, root))


def seen_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Served aircraft that actually occur in the observations."""
    return ac.seen_aircraft(tb.served_aircraft(spark, root), _obs(spark, root))


def fleet_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that appeared and disappeared from week to week, estimated from stored daily summaries."""
    path = st.layer_path(new_run_dir(spark, "fleet_turnover"), "gold", "daily_fleet")
    st.write_layer(to.daily_fleet(_obs(spark, root)), path)
    return to.fleet_turnover(spark.read.schema("fleet binary, day date").parquet(path))


def unregistered_seen_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Observed addresses that no registry load knows, with their activity."""
    return ac.unregistered_seen_aircraft(_obs(spark, root), _clean_registry(spark, root).select("icao"))


def airframe_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every address with the group of addresses that share its registrations, directly or through others."""
    return af.airframe_groups(_obs(spark, root), _clean_registry(spark, root))


def aircraft_fuel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each served aircraft with its type's latest fuel rate and whether it is usable."""
    return ac.aircraft_fuel_rates(tb.served_aircraft(spark, root), _fuel_rates(spark, root))


# ---------------------------------------------------------------------------
# Emissions.


def hours_flown(spark: SparkSession, root: str) -> DataFrame:
    """Served positions and hours flown per aircraft and UTC day, five seconds per position."""
    return em.hours_flown(tb.served_positions(spark, root)).select("icao", "day", "positions", "hours_flown")


def aircraft_day_co2(spark: SparkSession, root: str) -> DataFrame:
    """Hours flown and CO2 for every aircraft-day of the served positions table."""
    return em.aircraft_day_co2(
        tb.served_positions(spark, root), tb.served_aircraft(spark, root), _fuel_rates(spark, root)
    )


def daily_emissions_report(spark: SparkSession, root: str) -> DataFrame:
    """Hours flown and CO2 per aircraft and UTC day of the history, typed by the registry."""
    return em.daily_emissions_report(_obs(spark, root), _registry_state(spark, root), _fuel_rates(spark, root))


def complete_fleet_emissions(spark: SparkSession, root: str) -> DataFrame:
    """The daily emissions report with CO2 for all aircraft: where the type or its fuel rate is unknown, the rate
    is learned from flight profiles. The model and its held-out error are saved under the work folder."""
    out = new_run_dir(spark, "complete_fleet_emissions")
    known = known_rates(_registry_state(spark, root), _fuel_rates(spark, root)).withColumnRenamed("icao", "hex")
    profiles = st.stage(profile_features(_obs(spark, root)).join(known, "hex", "left"), "flight-profiles")
    fitted = fit_fuel_model(profiles, default_rate=DEFAULT_FUEL_RATE)
    if fitted.model is not None:
        fitted.model.write().save(f"{out}/model")
    spark.createDataFrame(
        [(fitted.error, fitted.median_error, fitted.held_out)], "error double, median_error double, held_out long"
    ).write.parquet(f"{out}/quality")
    return complete_emissions(daily_emissions_report(spark, root), profiles, fitted)


def top_emitters_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest CO2 aircraft of each UTC day."""
    return em.top_emitters_by_day(daily_emissions_report(spark, root))


def emissions_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Fleet hours and CO2 per registry aircraft type and calendar month."""
    return em.emissions_by_type_month(daily_emissions_report(spark, root), _registry_state(spark, root))


def emissions_by_operator_month(spark: SparkSession, root: str) -> DataFrame:
    """Hours and CO2 per registered operator and calendar month."""
    return em.emissions_by_operator_month(daily_emissions_report(spark, root), _registry_state(spark, root))


# ---------------------------------------------------------------------------
# Traffic, tracks and quality.


def heavy_hitter_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses holding at least 1% of all reports, such as a shared default address."""
    return tf.heavy_hitter_addresses(_obs(spark, root))


def non_icao_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per '~'-flagged address: reports, first and last time, and whether its ICAO twin reports."""
    return tf.non_icao_addresses(_obs(spark, root))


def hourly_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft, reports and snapshot files per UTC hour."""
    return tf.hourly_traffic_counts(_obs(spark, root))


def grid_traffic_density(spark: SparkSession, root: str) -> DataFrame:
    """Reports and distinct aircraft per one-degree cell and UTC hour."""
    return tf.grid_traffic_density(_obs(spark, root))


def approx_daily_distinct_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Distinct addresses per UTC day (counted exactly, which meets any error bound)."""
    return tf.daily_distinct_aircraft(_obs(spark, root))


def approx_altitude_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile altitude per type designator."""
    return tf.altitude_percentiles(_obs(spark, root))


def approx_busiest_cells(spark: SparkSession, root: str) -> DataFrame:
    """One-degree cells holding more than 0.5% of all positioned reports."""
    return tf.busiest_cells(_obs(spark, root))


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airborne aircraft within ten nautical miles, with their nearest approach of each day."""
    return en.close_encounters(_obs(spark, root))


def flight_segments(spark: SparkSession, root: str) -> DataFrame:
    """Flights per address, split at pauses longer than thirty minutes."""
    return tr.flight_segments(_obs(spark, root))


def flight_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every flight with its departure and arrival airfield, found from where aircraft stand and taxi."""
    return fd.flight_routes(_obs(spark, root))


def simplified_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every flight's track in few points, no reported position more than 1 km off the line."""
    return sl.simplified_tracks(_obs(spark, root))


def track_distance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance flown per address and UTC day."""
    return tr.track_distance_by_day(_obs(spark, root))


def last_known_position(spark: SparkSession, root: str) -> DataFrame:
    """The latest positioned report of every address."""
    return tr.last_known_position(_obs(spark, root))


def emergency_report(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft-day with a declared emergency: codes, first and last time, reports."""
    return qu.emergency_report(_obs(spark, root))


def squawk_emergency_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reports whose emergency squawk and emergency status disagree."""
    return qu.squawk_emergency_mismatch(_obs(spark, root))


def data_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Counts of dirty conditions per snapshot file."""
    return qu.data_quality_by_file(_obs(spark, root))


def duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Files whose silver rows were written more than once, with the repeat counts."""
    return ob.duplicate_reports(_obs(spark, root))


def observations_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The history with each report once, written whole (every column kept); returns
    the key report columns of the written table."""
    out = new_run_dir(spark, "observations_dedup")
    path = st.layer_path(out, "silver", "observations_dedup")
    ob.observations_dedup(_obs(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select(*ob.OBSERVATIONS_DEDUP_COLUMNS)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Barometric altitude as a number for every report; non-numbers become NULL."""
    return ob.coerce_numeric(_obs(spark, root))


def emergency_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every report with a flag for a declared emergency."""
    return ob.emergency_flags(_obs(spark, root))


def silver_observations(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the whole history, written by day (undated rows quarantined) and
    returned as written."""
    out = new_run_dir(spark, "silver_observations")
    pl.write_silver(ob.silver_observations(_obs(spark, root)), out, "observations")
    dated = spark.read.parquet(st.layer_path(out, "silver", "observations"))
    quarantined = st.read_or_empty(spark, st.layer_path(out, "quarantine", "observations"), dated.drop("day"))
    undated = quarantined.withColumn("day", F.lit(None).cast("date"))
    cols = ["source_file", "pos", "icao", "timestamp", "id", "day", "r", "t", "alt_baro", "gs", "emergency", "lat", "lon"]
    return dated.select(*cols).unionByName(undated.select(*cols))


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Labelled map markers for every report with both coordinates."""
    return mp.map_markers(_obs(spark, root))


def map_center(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of each snapshot, the centre of its map."""
    return mp.map_center(_obs(spark, root))


def union_observation_batches(spark: SparkSession, root: str) -> DataFrame:
    """The silver history plus reports of newly landed files, by column name."""
    cols = ["source_file", "pos", "now", "hex", "r", "t", "alt_baro", "gs", "lat", "lon", "emergency"]
    history = _obs(spark, root).select(*cols)
    return ob.union_observation_batches(history, sn.bronze_reports(tb.snapshot_files(spark, root))).select(*cols)


# ---------------------------------------------------------------------------
# Registry and fuel.


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every registry line that is one JSON object; skipped lines are counted per load in a report."""
    lines = tb.registry_lines(spark, root)
    skipped_line_counts(lines).write.parquet(st.layer_path(new_run_dir(spark, "read_registry"), "reports", "skipped_lines"))
    return _read_registry(lines)


def registry_periods(spark: SparkSession, root: str) -> DataFrame:
    """The registry's whole history as dated periods, so that a day's flights find the owner of that day."""
    path = st.layer_path(new_run_dir(spark, "registry_periods"), "served", "registry_periods")
    pl.registry_periods_load(spark, tb.registry_lines(spark, root), path)
    return spark.read.parquet(path)


def clean_registry(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned registry rows per load: '~' stripped from the address, absent values ''."""
    return _clean_registry(spark, root)


def registry_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current registry row per address, with the load it came from."""
    return rg.registry_latest(_clean_registry(spark, root))


def registry_changes_between_loads(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft added, removed or changed between consecutive registry loads."""
    return rg.registry_changes_between_loads(_clean_registry(spark, root))


def registry_load(spark: SparkSession, root: str) -> DataFrame:
    """Every dated load applied in order; the registry table as it stands afterwards."""
    out = new_run_dir(spark, "registry_load")
    path = st.layer_path(out, "served", "registry")
    pl.registry_load(spark, tb.registry_lines(spark, root), out, path)
    return spark.read.parquet(path).select("icao", *rg.REGISTRY_COLUMNS)


def read_fuel_rates(spark: SparkSession, root: str) -> DataFrame:
    """One row per member of each fuel-rate document, in document order."""
    return _read_fuel_rates(tb.fuel_docs(spark, root)).select("load_day", "entry_pos", "aircraft_type", "is_object", "galph_text")


def clean_fuel_rates(spark: SparkSession, root: str) -> DataFrame:
    """Usable fuel-rate entries of each document, with the rate as a number."""
    return _clean_fuel_rates(_read_fuel_rates(tb.fuel_docs(spark, root)))


def fuel_rates_load(spark: SparkSession, root: str) -> DataFrame:
    """Every dated fuel document applied in order; the rates table afterwards."""
    out = new_run_dir(spark, "fuel_rates_load")
    path = st.layer_path(out, "served", "fuel_consumption")
    pl.fuel_rates_load(spark, tb.fuel_docs(spark, root), out, path)
    return spark.read.parquet(path).select("aircraft_type", "name", "galph", "category", "source")


def insert_missing_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Served aircraft plus every registry aircraft they lack; existing rows untouched."""
    served = tb.served_aircraft(spark, root)
    registry = rg.registry_details(_registry_state(spark, root))
    return st.insert_missing(served, registry.select(*served.columns), ["icao"])


# ---------------------------------------------------------------------------
# Requests against served tables.


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every request checked; rejected ones are also written to a reject table."""
    out = new_run_dir(spark, "request_validation")
    checked = rq.request_validation(tb.lookup_requests(spark, root))
    checked.filter(~F.col("valid")).write.parquet(st.layer_path(out, "rejected", "lookup_requests"))
    return checked


def aircraft_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the served aircraft list for every valid list request."""
    return rq.aircraft_list_pages(tb.lookup_requests(spark, root), tb.served_aircraft(spark, root))


def aircraft_details_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the enriched list of observed aircraft for every valid request."""
    return rq.aircraft_details_pages(tb.lookup_requests(spark, root), enrich_aircraft(spark, root))


def aircraft_positions_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of one aircraft's served track, in time order, for every valid request."""
    return rq.aircraft_positions_pages(tb.lookup_requests(spark, root), tb.served_positions(spark, root))


def aircraft_statistics_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Statistics for every valid statistics request; unknown aircraft get zeros."""
    return rq.aircraft_statistics_lookup(tb.lookup_requests(spark, root), _obs(spark, root))


def aircraft_co2_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Hours flown and CO2 for every valid CO2 request (aircraft and UTC day)."""
    return rq.aircraft_co2_lookup(
        tb.lookup_requests(spark, root),
        tb.served_positions(spark, root),
        tb.served_aircraft(spark, root),
        _fuel_rates(spark, root),
    )


def positions_on_day(spark: SparkSession, root: str) -> DataFrame:
    """Served positions of every requested (aircraft, UTC day)."""
    return rq.positions_on_day(tb.lookup_requests(spark, root), tb.served_positions(spark, root))


# ---------------------------------------------------------------------------
# Landed files and listings.


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Parse status and header of every landed snapshot file; files that do not parse are also listed in quarantine."""
    headers = st.stage(sn.read_snapshots(tb.snapshot_files(spark, root)), "snapshot-headers")
    bad = headers.filter(F.col("status") == "bad").select("path")
    bad.write.parquet(st.layer_path(new_run_dir(spark, "read_snapshots"), "quarantine", "snapshot_files"))
    return headers


def explode_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per aircraft element of every landed snapshot file."""
    return sn.explode_snapshots(tb.snapshot_files(spark, root))


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Silver reports of the landed files: address, resolved timestamp and position id."""
    return sn.normalize_snapshots(tb.snapshot_files(spark, root), keep=("path",)).select(
        "path", "pos", "icao", "timestamp", "id", "lat", "lon", "alt_baro"
    )


def snapshot_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the landed files, ranked per aircraft by time."""
    return sn.snapshot_positions(tb.snapshot_files(spark, root))


def snapshot_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of aircraft elements carrying each feed field, per day."""
    return sn.snapshot_field_coverage(tb.snapshot_files(spark, root))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed files and bytes per day, split by actual compression."""
    return fl.file_inventory(tb.snapshot_files(spark, root))


def first_files(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 landed files of each day by name: the daily gold batch."""
    return fl.first_files(tb.snapshot_files(spark, root))


def late_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed more than an hour after (or before) their snapshot slot."""
    return fl.late_snapshot_files(tb.snapshot_files(spark, root))


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected snapshot file names of each landed day, up to 100 slots."""
    return fl.snapshot_manifest(tb.snapshot_files(spark, root))


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot-file links of the listing pages, resolved to absolute URLs."""
    return _listing_links(tb.listing_pages(spark, root))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the first 100 listed files not yet landed, in listing order."""
    return fl.pending_files(tb.listing_pages(spark, root), tb.snapshot_files(spark, root))


def history_backlog_runs(spark: SparkSession, root: str) -> DataFrame:
    """The 100-file history run in which each pending file would be fetched."""
    return fl.history_backlog_runs(tb.listing_pages(spark, root), tb.snapshot_files(spark, root))


# ---------------------------------------------------------------------------
# Loads into served tables.


def _staged_positions(spark, root, out) -> str:
    path = st.layer_path(out, "served", "positions")
    pl.publish_positions(tb.served_positions(spark, root), path)
    return path


def prepare_day_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per-day aircraft, positions and statistics from every landed file; returns the statistics."""
    out = new_run_dir(spark, "prepare_day_tables")
    return pl.prepare_day_tables(spark, tb.snapshot_files(spark, root), out)


def history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file into silver and the served positions table, upserted by id."""
    out = new_run_dir(spark, "history_ingest")
    path = _staged_positions(spark, root, out)
    pl.history_ingest(spark, tb.snapshot_files(spark, root), out, path)
    return pl.read_positions(spark, path)


def silver_all_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fetched files as silver reports with every field of the feed, written by day; reports without an id are
    quarantined, and files that do not parse listed. Returns all reports as written."""
    out = new_run_dir(spark, "silver_all_fields")
    fetched = tb.archive_files(spark, root).filter((F.col("status") == 200) & F.col("content").isNotNull())
    files = fetched.select(F.col("url").alias("path"), F.lit(None).cast("timestamp").alias("landed_at"), "content")
    reports = st.stage(sn.feed_reports(files), "reports")
    pl.write_silver_batch(reports, out, "readsb-hist")
    written = [st.read_or_empty(spark, st.layer_path(out, layer, "readsb-hist"), reports) for layer in ("silver", "quarantine")]
    columns = [F.col("path").alias("url"), "pos", "icao", "timestamp", "id", *FEED_FIELDS, "other_fields"]
    return written[0].select(*columns).unionByName(written[1].select(*columns))


def scheduled_history_load(spark: SparkSession, root: str) -> DataFrame:
    """One whole history load, from the archive's listing to the served positions, which are returned."""
    out = new_run_dir(spark, "scheduled_history_load")
    path = _staged_positions(spark, root, out)
    archive = tb.archive_files(spark, root)
    load_backlog(
        spark, tb.listing_pages(spark, root), tb.snapshot_files(spark, root), lambda manifest: land_from_table(manifest, archive), out, path
    )
    return pl.read_positions(spark, path)


def emissions_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Hours and CO2 before and after a load, for the aircraft-days that the landed files touch."""
    out = new_run_dir(spark, "emissions_restatement")
    path = _staged_positions(spark, root, out)
    types, rates = tb.served_aircraft(spark, root), _fuel_rates(spark, root)
    gold = st.layer_path(out, "gold", "emissions")
    hours = em.hours_flown(tb.served_positions(spark, root))
    st.write_layer(em.with_co2(hours, types, rates), gold)
    return pl.restate_emissions(spark, tb.snapshot_files(spark, root), out, path, types, rates, gold)


def gold_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 files per day into gold aircraft and counts, upserted into served tables."""
    out = new_run_dir(spark, "gold_daily_load")
    aircraft_path = st.layer_path(out, "served", "aircraft")
    tb.served_aircraft(spark, root).write.parquet(aircraft_path)
    counts_path = st.layer_path(out, "served", "aircraft_co2")
    pl.gold_daily_load(spark, tb.snapshot_files(spark, root), out, aircraft_path, counts_path)
    return spark.read.parquet(counts_path).select("icao", "day", "count")


AREA_REQUESTS = (
    ar.AreaRequest("airport", 40.5, 40.8, -74.0, -73.6, datetime.datetime(2023, 11, 3), datetime.datetime(2023, 11, 4)),
    ar.AreaRequest("region", 45, 55, 0, 20, datetime.datetime(2023, 11, 5, 6), datetime.datetime(2023, 11, 5, 18)),
    ar.AreaRequest("dateline", 20, 70, 170, -170, datetime.datetime(2023, 11, 1), datetime.datetime(2023, 11, 13)),
)


def positions_in_area(spark: SparkSession, root: str, requests: tuple[ar.AreaRequest, ...] = AREA_REQUESTS) -> DataFrame:
    """Served positions stored by place and time, and the answers to map requests read from that table."""
    path = st.layer_path(new_run_dir(spark, "positions_in_area"), "served", "positions_by_place")
    ar.write_by_place(tb.served_positions(spark, root), path)
    return reduce(DataFrame.unionByName, [ar.positions_in_area(spark, path, r) for r in requests])


def publishable_positions(spark: SparkSession, root: str) -> DataFrame:
    """Served positions without private aircraft, written as a public table of their own; withheld aircraft
    are listed with the reason beside the served tables."""
    out = new_run_dir(spark, "publishable_positions")
    withheld = pr.withheld_aircraft(tb.registry_lines(spark, root), _obs(spark, root))
    pl.publish_public_positions(spark, tb.served_positions(spark, root), withheld, out)
    return spark.read.parquet(st.layer_path(out, "public", "positions")).select(*pl.POSITION_COLUMNS)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Files and positions of each day from the archive's listing to the served table; problem files are listed by name."""
    obs = _obs(spark, root)
    files = st.stage(rc.file_layers(listing_links(spark, root), sn.read_snapshots(tb.snapshot_files(spark, root)), obs), "file-layers")
    lists = new_run_dir(spark, "load_reconciliation")
    for problem in rc.PROBLEMS:
        files.filter(problem).select("day", "file").write.parquet(st.layer_path(lists, "reports", problem))
    silver = ob.silver_observations(obs).filter(F.col("id").isNotNull()).select("id", "source_file", "pos", "lat", "lon")
    updates = st.latest_per_key(silver, ["id"], ["source_file", "pos"])
    return rc.load_reconciliation(files, updates, tb.served_positions(spark, root))


def upsert_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions of all observations merged into the served table by id; only the
    touched days are rewritten. The greatest (source_file, pos) wins a repeated id."""
    out = new_run_dir(spark, "upsert_positions")
    path = _staged_positions(spark, root, out)
    updates = ob.silver_observations(_obs(spark, root)).filter(F.col("id").isNotNull())
    st.upsert(
        spark,
        path,
        updates.select("id", "icao", "timestamp", "lat", "lon", "day", "source_file", "pos"),
        keys=["id"],
        update_cols=["icao", "timestamp", "lat", "lon"],
        partition_col="day",
        dedup_order=["source_file", "pos"],
    )
    return pl.read_positions(spark, path)


def _latest_observed_positions(spark, root) -> DataFrame:
    silver = ob.silver_observations(_obs(spark, root)).filter(F.col("id").isNotNull())
    latest = st.latest_per_key(
        silver.select("id", "source_file", "pos", "icao", "timestamp", "lat", "lon", "day"),
        ["id", "day"],  # an id has one day, and a filter on it reaches the rows before they are grouped
        ["source_file", "pos"],
    )
    return latest.select(
        *pl.POSITION_COLUMNS[:5],
        F.lit(None).cast("double").alias("altitude_baro"),
        F.lit(None).cast("double").alias("ground_speed"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("long").alias("pos"),
        "day",
    )


def replace_day_partition(spark: SparkSession, root: str, day: str = "2023-11-05") -> DataFrame:
    """One day of the served positions table refreshed from that day's observations."""
    out = new_run_dir(spark, "replace_day_partition")
    path = _staged_positions(spark, root, out)
    fresh = _latest_observed_positions(spark, root)
    st.replace_partition(fresh, path, day)
    return pl.read_positions(spark, path)


def write_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Observed positions added only for days the served table does not hold yet."""
    out = new_run_dir(spark, "write_if_absent")
    path = _staged_positions(spark, root, out)
    fresh = _latest_observed_positions(spark, root).filter(F.col("day").isNotNull())
    st.write_if_absent(fresh, path)
    return pl.read_positions(spark, path)


def upsert_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """First-seen registration and type of every observed aircraft merged by icao."""
    out = new_run_dir(spark, "upsert_aircraft")
    path = st.layer_path(out, "served", "aircraft")
    served = tb.served_aircraft(spark, root)
    served.write.parquet(path)
    st.upsert(spark, path, ac.first_aircraft(_obs(spark, root)), keys=["icao"], update_cols=["registration", "type"])
    return spark.read.parquet(path).select(*served.columns)


STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("icao", T.StringType()),
        T.StructField("max_altitude_baro", T.DoubleType()),
        T.StructField("max_ground_speed", T.DoubleType()),
        T.StructField("had_emergency", T.BooleanType()),
    ]
)


def statistics_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-aircraft statistics written as one sorted CSV export and read back."""
    out = new_run_dir(spark, "statistics_csv_export")
    path = st.layer_path(out, "exports", "statistics")
    write_csv_table(ac.aircraft_statistics(_obs(spark, root)), path, ["icao"])
    return read_csv_table(spark, path, STATISTICS_SCHEMA)


def emitter_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Categories of every address: reported, else predicted by a model trained on the
    rest. The fitted model and its held-out accuracy are saved under the work folder."""
    out = new_run_dir(spark, "emitter_category_model")
    ensure_checkpoint_dir(spark)
    features = profile_features(_obs(spark, root)).checkpoint()
    fitted = fit_category_model(features)
    fitted.model.write().save(f"{out}/model")
    spark.createDataFrame(
        [(fitted.holdout_accuracy, fitted.majority_rate, fitted.holdout_size)],
        "holdout_accuracy double, majority_rate double, holdout_size long",
    ).write.parquet(f"{out}/quality")
    return categorize(features, fitted)


def airborne_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours per aircraft and UTC day from all reports and from airborne reports only."""
    return em.airborne_hours(_obs(spark, root))


POSITIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def daily_positions_export(spark: SparkSession, root: str) -> DataFrame:
    """Served positions exported as CSV, one folder per UTC day sorted by address then
    time, and read back with a fixed schema."""
    out = new_run_dir(spark, "daily_positions_export")
    path = st.layer_path(out, "exports", "positions")
    positions = tb.served_positions(spark, root).filter(F.col("icao").isNotNull() & F.col("timestamp").isNotNull())
    dated = positions.select("id", "icao", "timestamp", "lat", "lon", utc_day(F.col("timestamp")).alias("day"))
    write_csv_table(dated, path, ["icao", "timestamp", "id"], partition_by="day")
    return read_csv_table(spark, path, POSITIONS_CSV_SCHEMA)
