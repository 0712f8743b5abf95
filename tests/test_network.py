"""Tests comparing the graph jobs with single-machine reference implementations."""

import datetime
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightlens.analytics import queries, timeline
from flightlens.operators import distribution, propagation
from flightlens.operators.components import label_components
from flightlens.schemas import BIGINT, schema_of
from tests.support import (
    make_flight,
    make_flights_df,
    make_df,
    collect_sorted_rows,
    run_sql,
)

FLOWN_LEGS_SQL = """SELECT originairportid, destairportid, distance FROM on_time_performance
           WHERE cancelled IS NOT TRUE AND originairportid <> destairportid"""

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_pagerank_matches_stationary_distribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    legs = collect_sorted_rows(run_sql(FLOWN_LEGS_SQL, data_dir))
    index = {
        a: i
        for i, a in enumerate(sorted({airport for leg in legs for airport in leg[:2]}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for origin, dest, _ in legs:
        adjacency[index[origin], index[dest]] += 1
    departures = adjacency.sum(axis=1)
    adjacency[departures == 0] = 1
    transition_matrix = 0.85 * adjacency / adjacency.sum(
        axis=1, keepdims=True
    ) + 0.15 / max(len(index), 1)
    stationary_probs = np.linalg.matrix_power(transition_matrix, 1024)[:1].ravel()

    ranks = collect_sorted_rows(queries.airport_network_rank(spark, data_dir))
    assert [row[:2] for row in ranks] == list(zip(index, departures))
    assert [row[2] for row in ranks] == pytest.approx(list(stationary_probs), rel=1e-7)


def dijkstra(edges, source):
    adjacency = defaultdict(list)
    for origin, dest, weight in edges:
        adjacency[origin].append((dest, weight))
    distances, queue = {}, [(0, source)]
    while queue:
        distance, airport = heapq.heappop(queue)
        if airport not in distances:
            distances[airport] = distance
            for dest, weight in adjacency[airport]:
                heapq.heappush(queue, (distance + weight, dest))
    return distances


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_shortest_trips_match_dijkstra(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    legs = collect_sorted_rows(run_sql(f"{FLOWN_LEGS_SQL} AND distance > 0", data_dir))
    departures = Counter(origin for origin, _, _ in legs)
    hub = min(
        departures, key=lambda airport: (-departures[airport], airport), default=None
    )
    hops = dijkstra([(a, b, 1) for a, b, _ in legs], hub)
    miles = dijkstra(legs, hub)
    airports = sorted({airport for leg in legs for airport in leg[:2]})
    expected = [
        (airport, hops.get(airport), miles.get(airport)) for airport in airports
    ]
    assert (
        collect_sorted_rows(queries.shortest_trips_from_hub(spark, data_dir))
        == expected
    )


def test_shortest_paths_handles_long_paths_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(propagation, "EDGES_PER_TASK", 10)
    edges_df = spark.range(12).selectExpr("id AS src", "id + 1 AS dst", "3 AS miles")
    distances_df = propagation.shortest_paths(edges_df, spark.range(1), ["miles"])
    assert collect_sorted_rows(distances_df) == [(n, 3 * n) for n in range(13)]


@pytest.mark.parametrize("max_links_in_task", [1000, 20])
def test_connected_components_with_in_task_and_join_strategies(
    spark, max_links_in_task
):
    rng = random.Random(3)
    path = rng.sample(range(-20, 20), 40)
    graphs = [
        list(zip(path, path[1:])),
        [(n, n + 1) for n in range(30)] + [(2**60, 2**60)],
        [(rng.randrange(60), rng.randrange(60)) for _ in range(40)],
        [(1, 2), (3, 3)],
    ]
    expected = []
    for graph_id, edges in enumerate(graphs):
        components = defaultdict(set)
        for src, dst in edges:
            merged = components[src] | components[dst] | {src, dst}
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (graph_id, min(edge), max(edge), min(components[edge[0]])) for edge in edges
        ]

    schema = schema_of(graph=BIGINT, low=BIGINT, high=BIGINT)
    edges = make_df(spark, schema, [dict(zip(schema.names, row)) for row in expected])
    assert collect_sorted_rows(
        label_components(edges, ["graph"], max_links_in_task)
    ) == sorted(expected)


def make_scheduled_flight(origin, dest, offsets, error=0):
    arrival = (23 * 60 + 120 + offsets[dest] - offsets[origin] + error) % 1440
    times = {
        "crsdeptime": 2300,
        "deptime": 2310,
        "crsarrtime": arrival // 60 * 100 + arrival % 60,
    }
    return make_flight(originairportid=origin, destairportid=dest, **times)


def test_infers_clock_offsets_transitively_despite_incorrect_times(spark):
    offsets = {n: 60 * (n % 4) - 90 * (n == 7) for n in range(12)} | {50: 0, 51: -120}
    schedule_df = make_flights_df(
        spark,
        *[make_scheduled_flight(0, dest, offsets) for dest in (1, 2)] * 9,
        *[make_scheduled_flight(n + 1, n, offsets) for n in range(11)] * 3,
        make_scheduled_flight(0, 1, offsets, error=7),
        make_scheduled_flight(5, 4, offsets, error=60),
        make_scheduled_flight(0, 9, offsets, error=180),
        make_scheduled_flight(50, 51, offsets),
    )
    offsets_df = timeline.infer_clock_offsets(schedule_df)
    expected = [
        (airport, 50 * (airport >= 50), offset) for airport, offset in offsets.items()
    ]
    assert (
        collect_sorted_rows(
            offsets_df, "airportid", "anchor_airportid", "offset_minutes"
        )
        == expected
    )
    assert collect_sorted_rows(
        offsets_df.filter("airportid = 9"), "flights", "agreeing_share"
    ) == [(7, 6 / 7)]

    converted_flight = (
        timeline.convert_to_anchor_time(schedule_df, offsets_df)
        .filter("originairportid = 3")
        .first()
    )
    assert converted_flight.scheduled_departure == datetime.datetime(2019, 1, 15, 20, 0)
    assert converted_flight.actual_arrival == datetime.datetime(2019, 1, 15, 22, 10)


def test_clock_offsets_match_nearly_all_sample_schedules(spark, sample_dir):
    offsets_df = queries.infer_airport_clock_offsets(spark, sample_dir)
    offsets = dict(collect_sorted_rows(offsets_df, "airportid", "offset_minutes"))
    clock_diff_sql = "(crsarrtime // 100 - crsdeptime // 100) * 60 + crsarrtime % 100 - crsdeptime % 100"
    sql = (
        FLOWN_LEGS_SQL.replace(
            "distance", f"{clock_diff_sql} - crselapsedtime AS shift"
        )
        + " AND shift NOT NULL"
    )
    legs = collect_sorted_rows(run_sql(sql, sample_dir))
    matches = [
        (offsets[dest] - offsets[origin] - shift) % 1440 == 0
        for origin, dest, shift in legs
    ]
    assert sum(matches) / len(matches) > 0.995


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES[1:])
def test_timeline_preserves_all_scheduled_flights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.flights_on_one_timeline(spark, data_dir).toArrow()
    assert result.num_rows == queries.flight_timestamps(spark, data_dir).count()
