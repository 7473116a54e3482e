"""Job registry, grouped by topic. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbflow.analytics import (
    arrivals,
    demand,
    flight_weather,
    geography,
    listings,
    network,
    population,
    sketches,
)
from kerbflow.analytics import weather as weather_reports
from kerbflow.extract import pages, responses
from kerbflow.extract import airports as airport_feed
from kerbflow.extract import arrivals as arrival_feed
from kerbflow.extract import forecasts as forecast_feed
from kerbflow.loads import (
    airports,
    backfill,
    cities,
    daily,
    database,
    flights,
    live_view,
    weather,
)
from kerbflow.models import cancellations, feels_like, forecasts, profiles, rides
from kerbflow.models import arrivals as arrival_model
from kerbflow.plans import relocation, requests
from kerbflow.quality import audits, checks, repairs
from kerbflow.sources import archive, catalog, inputs, jdbc
from kerbflow.streaming import monitoring, outlook, tables

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "Plan requests": (
        requests.plan_page_requests,
        requests.plan_location_requests,
        requests.plan_arrival_requests,
        requests.plan_retries,
    ),
    "Extract": (
        pages.infobox_rows,
        pages.city_geo,
        pages.city_population,
        pages.city_fact_history,
        responses.route_responses,
        forecast_feed.flatten_forecasts,
        airport_feed.flatten_airports,
        arrival_feed.flatten_arrivals,
        arrival_feed.arrivals_in_window,
        arrival_feed.arrivals_for_served_cities,
    ),
    "Load": (
        daily.daily_run,
        cities.load_cities,
        cities.load_population,
        weather.refresh_weather,
        airports.refresh_airports,
        flights.refresh_flights,
        backfill.backfill_weather,
        backfill.backfill_flights,
        weather.weather_change_feed,
        airports.airport_replace_impact,
        flights.assign_flight_ids,
    ),
    "Publish": (
        inputs.preview_cities,
        catalog.create_schema,
        live_view.lasting_weather_view,
        jdbc.database_round_trip,
        database.database_upsert,
        database.database_import,
        archive.archive_flights_by_day,
    ),
    "Check and repair": (
        checks.check_keys,
        checks.check_foreign_keys,
        checks.quarantine_feed_items,
        pages.population_footnote_audit,
        audits.check_column_values,
        audits.city_name_variants,
        audits.implausible_population,
        audits.superseded_flights,
        audits.stale_flight_cities,
        repairs.cascade_delete_cities,
        repairs.merge_duplicate_cities,
        repairs.dedupe_unnumbered_flights,
    ),
    "Flights and their weather": (
        flight_weather.flight_weather_view,
        flight_weather.nearest_weather,
        flight_weather.nearest_weather_zoned,
        flight_weather.interpolated_arrival_weather,
        flight_weather.forecast_known_at_fetch,
    ),
    "Demand and relocation": (
        demand.city_block_demand,
        demand.wet_arrival_share,
        demand.arrivals_rollup,
        demand.relocation_candidates,
        relocation.fleet_relocation_plan,
    ),
    "Arrivals": (
        arrivals.arrivals_per_capita,
        arrivals.arrival_week_profile,
        arrivals.peak_arrival_hour,
        arrivals.aircraft_landings,
        arrivals.top_origins_per_city,
        arrivals.city_flow_imbalance,
        arrivals.unusual_arrival_days,
        listings.schedule_changes,
        listings.passenger_landings,
        sketches.approx_distinct_flights,
        sketches.approx_frequent_origins,
    ),
    "Weather and population": (
        weather_reports.daily_weather_summary,
        weather_reports.rain_spells,
        weather_reports.weather_gaps,
        weather_reports.forecast_drift_by_lead,
        sketches.approx_weather_quantiles,
        population.population_growth,
    ),
    "Geography and networks": (
        geography.airports_within_radius,
        geography.top_airports_per_city,
        geography.nearest_airport_any_distance,
        geography.airport_search_audit,
        geography.truck_service_zones,
        network.shared_airport_regions,
        network.shortest_routes_from_hub,
        network.airport_rank,
    ),
    "Models": (
        arrival_model.predict_city_arrivals,
        rides.predict_ride_demand,
        forecasts.correct_temperature_forecasts,
        forecasts.predict_wet_blocks,
        cancellations.predict_cancellations,
        profiles.cluster_city_profiles,
        feels_like.fill_feels_like,
    ),
    "Replay through the streams": (
        tables.stream_weather_refresh,
        tables.stream_flight_refresh,
        tables.stream_city_facts,
        outlook.stream_arrival_weather,
        outlook.stream_arrival_windows,
        outlook.stream_rain_alerts,
        monitoring.stream_feed_health,
        monitoring.stream_failure_bursts,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
