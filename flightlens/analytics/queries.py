"""Named analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.analytics import (
    aircraft,
    airports,
    causes,
    connections,
    estimates,
    network,
    profiles,
    punctuality,
    timeline,
    traffic,
)
from flightlens.operators.cleaning import convert_traffic
from flightlens.schemas import ROUTE_KEY
from flightlens.sources.tables import read_extracts, read_flights, read_table


def delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten chart series of average delay per cause, by distance and by departure hour."""
    return profiles.build_chart_series(read_flights(spark, data_dir))


def avg_delay_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per cause by distance, with a sort order column."""
    return profiles.add_distance_sort_order(
        profiles.compute_delay_by_distance(read_flights(spark, data_dir))
    )


def sort_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per cause by distance, sorted by ascending distance, nulls last."""
    return profiles.in_distance_order(
        profiles.compute_delay_by_distance(read_flights(spark, data_dir))
    )


def avg_delay_by_dep_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per cause by actual departure hour."""
    return profiles.compute_delay_by_departure_hour(read_flights(spark, data_dir))


def avg_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per cause by origin and by destination, with airport names."""
    airports_df = read_table(spark, data_dir, "master_coordinates")
    return profiles.compute_delay_by_airport(read_flights(spark, data_dir), airports_df)


def delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cause's share of delay minutes and how often it is the primary cause."""
    return causes.compute_cause_shares(read_flights(spark, data_dir))


def delay_cause_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delay per cause with a year-over-year comparison."""
    return causes.compute_monthly_trend(read_flights(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by delay minutes for each month and cause."""
    return causes.get_top_routes_by_delay(read_flights(spark, data_dir))


def delay_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear regression and correlation of each delay cause against distance."""
    return causes.fit_distance_regression(read_flights(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of each delay cause per carrier."""
    return causes.compute_carrier_percentiles(read_flights(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate per year, with cancellations and carrier-caused delay."""
    carriers_df = read_table(spark, data_dir, "carrier_decode")
    return punctuality.rank_carriers_by_year(read_flights(spark, data_dir), carriers_df)


def punctuality_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time rates by weekday and scheduled departure hour."""
    return punctuality.compute_punctuality_by_schedule(read_flights(spark, data_dir))


def codeshare_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure and arrival delays per marketing network and operating carrier."""
    return punctuality.compute_punctuality_by_network(
        read_table(spark, data_dir, "flight_extracts")
    )


def flight_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled and actual departures as local timestamps, with the departure delay."""
    return punctuality.with_departure_times(read_flights(spark, data_dir)).select(
        "operating_airline",
        *ROUTE_KEY,
        "scheduled_departure",
        "actual_departure",
        "departure_delay",
    )


def delay_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay minutes per cause by origin airport, area and country, with a grand total."""
    return airports.compute_geographic_totals(
        read_flights(spark, data_dir),
        read_table(spark, data_dir, "master_coordinates"),
        read_table(spark, data_dir, "world_area_codes"),
    )


def rolling_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily delay over a seven-day rolling window."""
    return airports.compute_rolling_delay(read_flights(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which an airport's disruption rate exceeded twice its baseline."""
    return airports.find_disruption_streaks(read_flights(spark, data_dir))


def congestion_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute air-system (NAS) delay by the number of other departures within 30 minutes."""
    return airports.compute_congestion_profile(read_flights(spark, data_dir))


def taxi_times_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi times per airport."""
    return airports.compute_taxi_times(read_flights(spark, data_dir))


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay through each daily rotation to the originating flight."""
    return aircraft.find_delay_propagation_chains(read_extracts(spark, data_dir))


def turnaround_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk that a late arrival delays the next leg, by scheduled turnaround time."""
    return aircraft.compute_turnaround_risk(read_extracts(spark, data_dir))


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule padding, which inflates on-time rates, per carrier and route."""
    return punctuality.compute_padding_by_route(read_flights(spark, data_dir))


def passenger_delay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger delay minutes per carrier and month, weighted by reported traffic."""
    traffic_df = convert_traffic(read_table(spark, data_dir, "t_100_carrier"))
    return traffic.compute_passenger_minutes(read_flights(spark, data_dir), traffic_df)


def traffic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes found in the flight data, the traffic reports or both, per carrier and month."""
    traffic_df = read_table(spark, data_dir, "t_100_carrier")
    return traffic.compute_route_coverage(read_flights(spark, data_dir), traffic_df)


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's network centrality, an indicator of how far its delays can spread."""
    return network.compute_airport_centrality(read_flights(spark, data_dir))


def shortest_trips_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths, by legs and by miles, from the busiest airport to all others."""
    return network.find_shortest_paths_from_hub(read_flights(spark, data_dir))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carrier's daily connected components, within which delays can propagate."""
    return network.find_daily_airport_components(read_flights(spark, data_dir))


def infer_airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's relative time zone offset from scheduled times and durations."""
    return timeline.infer_clock_offsets(read_flights(spark, data_dir))


def flights_on_one_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert departures and arrivals to a common time zone for comparison across airports."""
    flights_df = read_flights(spark, data_dir)
    return timeline.convert_to_anchor_time(
        flights_df, timeline.infer_clock_offsets(flights_df)
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections missed due to delays or cancellations, per airport, carrier and month."""
    flights_df = read_flights(spark, data_dir)
    offsets_df = timeline.infer_clock_offsets(flights_df)
    timeline_df = timeline.convert_to_anchor_time(
        flights_df, offsets_df, keep=["flightdate", "cancelled"]
    )
    return connections.compute_connection_outcomes(timeline_df)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of flight delay, per airport and overall."""
    return estimates.estimate_delay_quantiles(read_flights(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate distinct flights with monthly row counts to detect duplicate loads."""
    return estimates.distinct_flights(read_flights(spark, data_dir))


def frequent_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all delayed flights."""
    return estimates.find_frequently_delayed_routes(read_flights(spark, data_dir))
