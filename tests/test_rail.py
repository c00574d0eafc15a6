"""Rail jobs against SQL statements, hand-worked routes and a brute-force walk enumeration."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablekit import schemas
from tablekit.operators.graph import Graph, shortest_paths
from tablekit.plans import rail
from tests.oracle import assert_same

CASES = [
    (rail.two_way_link_edges_at, rail.TWO_WAY_LINK_EDGES_SQL),
    (rail.transfer_edges_at, rail.TRANSFER_EDGES_SQL),
    (rail.rail_graph_vertices_at, rail.RAIL_GRAPH_VERTICES_SQL),
    (rail.selected_lines_subgraph_at, rail.SELECTED_LINES_SUBGRAPH_SQL),
    (rail.station_in_degrees_at, rail.STATION_IN_DEGREES_SQL),
    (rail.count_stations_by_status_at, rail.COUNT_STATIONS_BY_STATUS_SQL),
    (rail.line_station_counts_at, rail.LINE_STATION_COUNTS_SQL),
    (rail.interchange_groups_at, rail.INTERCHANGE_GROUPS_SQL),
    (rail.stations_by_stops_at, rail.STATIONS_BY_STOPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def _station(cd, g, name, line):
    return (cd, g, name, name, name, line, 1, "", 0.0, 0.0, "", "", 0, cd)


@pytest.fixture()
def hand_network(spark):
    # A=1, B=2, B2=3 (group B), C=4, D=5. Line 28001: A-B. Line 28002: B2-C. Line 99: A-C, C-D.
    stations = spark.createDataFrame(
        [_station(1, 1, "A", 28001), _station(2, 2, "B", 28001), _station(3, 2, "B2", 28002),
         _station(4, 4, "C", 28002), _station(5, 5, "D", 99)], schemas.RAIL_STATIONS)
    links = spark.createDataFrame([(28001, 1, 2), (28002, 3, 4), (99, 1, 4), (99, 4, 5)],
                                  schemas.RAIL_LINKS)
    return stations, links


def test_route_hand_cases(spark, hand_network):
    stations, links = hand_network
    got = rail.rail_route(stations, links, 1, 4).collect()
    assert [(r.cost, r.hops, r.path) for r in got] == [(2, 3, "A->B->C")]
    assert [(r.cost, r.hops, r.path) for r in rail.rail_route(stations, links, 1, 1).collect()] == [(0, 0, "A")]
    assert rail.rail_route(stations, links, 1, 5).collect() == []
    assert rail.rail_route(stations, links, 1, 4, max_hops=2).collect() == []


def test_people_graph_roles_and_in_degrees(spark):
    from tablekit.operators.graph import build_graph, count_vertices, in_degrees, subgraph
    # A made-up people graph: four people, one of them the chief, and who reports to whom.
    people = spark.createDataFrame([(3, "ann", "student"), (7, "bo", "postdoc"), (5, "cy", "chief"),
                                    (2, "di", "professor")], "id long, name string, pos string")
    edges = spark.createDataFrame([(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"),
                                   (5, 7, "pi"), (5, 9, "mentor")], "src long, dst long, relation string")
    g = build_graph(people.unionByName(people), edges, {"name": "", "pos": "missing"})
    assert g.vertices.count() == 5
    assert count_vertices(g, F.col("pos") == "chief").first().vertices == 1
    assert {r.id for r in g.vertices.where(F.col("pos") == "missing").collect()} == {9}
    got = {r.dst: r.in_degree for r in in_degrees(edges).collect()}
    assert got == {3: 1, 5: 1, 7: 2, 9: 1}
    known = subgraph(g, F.col("relation") != "collab", F.col("pos") != "missing")
    assert sorted((r.src, r.dst) for r in known.edges.collect()) == [(2, 5), (5, 3), (5, 7)]
    assert known.vertices.count() == 4


def _brute_force(n, edges, source, max_hops, names):
    """Every walk of at most ``max_hops`` edges, best by (cost, hops, vertex sequence)."""
    best = {source: (0, 0, (source,), names[source])}
    frontier = [(0, 0, (source,), names[source])]
    for _ in range(max_hops):
        nxt = []
        for cost, hops, seq, path in frontier:
            for s, d, w in edges:
                if s == seq[-1]:
                    label = (cost + w, hops + 1, seq + (d,), path + "->" + names[d] if w else path)
                    nxt.append(label)
                    if d not in best or label[:3] < best[d][:3]:
                        best[d] = label
        frontier = nxt
    return {v: (c, h, p) for v, (c, h, s, p) in best.items()}


@pytest.mark.parametrize("seed", range(6))
def test_shortest_paths_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(3, 6)
    names = {i: f"v{i}" for i in range(n)}
    edges = [(rng.randrange(n), rng.randrange(n), rng.choice([0, 1, 1, 2])) for _ in range(rng.randint(2, 9))]
    max_hops = rng.randint(1, 4)
    vertices = spark.createDataFrame([(i, names[i]) for i in range(n)], "id long, name string")
    edf = spark.createDataFrame(edges or [(0, 0, 1)], "src long, dst long, weight int")
    got = {r.id: (r.cost, r.hops, r.path)
           for r in shortest_paths(Graph(vertices, edf), 0, max_hops).collect()}
    assert got == _brute_force(n, edges or [(0, 0, 1)], 0, max_hops, names)


def test_shortest_paths_keep_cheaper_longer_route(spark):
    # 0 -> 3 directly costs 2; 0 -> 1 -> 2 -> 3 over zero-cost edges costs 0 but needs 3 edges.
    vertices = spark.createDataFrame([(i, f"v{i}") for i in range(4)], "id long, name string")
    edges = spark.createDataFrame([(0, 3, 2), (0, 1, 0), (1, 2, 0), (2, 3, 0)],
                                  "src long, dst long, weight int")
    rows = {r.id: (r.cost, r.hops) for r in shortest_paths(Graph(vertices, edges), 0, 5).collect()}
    assert rows[3] == (0, 3)
    rows = {r.id: (r.cost, r.hops) for r in shortest_paths(Graph(vertices, edges), 0, 2).collect()}
    assert rows[3] == (2, 1)


def test_route_on_table_reaches_listed_stations(spark, sf_small):
    stations = spark.read.parquet(f"{sf_small}/rail_stations.parquet")
    links = spark.read.parquet(f"{sf_small}/rail_links.parquet")
    source = rail.default_source(stations)
    paths = rail.rail_shortest_paths(stations, links, source)
    assert paths.where(F.col("id") == source).first().cost == 0
    assert paths.agg(F.max("hops")).first()[0] <= 20


def _python_routes(stations, links, source, max_hops=20, lines=None):
    """Hop-indexed dynamic program in plain Python: best (cost, hops, ids, path) per vertex."""
    names = {}
    for s in stations:
        names.setdefault(s.station_cd, s.station_name or "")
    edges = []
    for link in links:
        if lines is None or lines[0] <= link.line_cd <= lines[1]:
            edges += [(link.station_cd1, link.station_cd2, 1), (link.station_cd2, link.station_cd1, 1)]
    seen = set()
    for s in stations:
        if s.station_cd not in seen and s.station_g_cd != s.station_cd:
            edges += [(s.station_cd, s.station_g_cd, 0), (s.station_g_cd, s.station_cd, 0)]
        seen.add(s.station_cd)
    for a, b, _ in edges:
        names.setdefault(a, "")
        names.setdefault(b, "")
    best = {source: (0, 0, (source,), names[source])}
    current = dict(best)
    for _ in range(max_hops):
        nxt = {}
        for a, b, w in edges:
            if a in current:
                cost, hops, ids, path = current[a]
                label = (cost + w, hops + 1, ids + (b,), path + "->" + names[b] if w else path)
                if b not in nxt or label[:3] < nxt[b][:3]:
                    nxt[b] = label
        merged = dict(current)
        for v, label in nxt.items():
            if v not in merged or label[:3] < merged[v][:3]:
                merged[v] = label
        current = merged
    return {v: (c, h, p) for v, (c, h, _, p) in current.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_routes_on_tables_equal_python(spark, data_root, scale):
    import os
    folder = os.path.join(data_root, scale)
    stations_df = spark.read.parquet(f"{folder}/rail_stations.parquet")
    links_df = spark.read.parquet(f"{folder}/rail_links.parquet")
    source = rail.default_source(stations_df)
    got = {r.id: (r.cost, r.hops, r.path)
           for r in rail.rail_shortest_paths(stations_df, links_df, source).collect()}
    want = _python_routes(stations_df.collect(), links_df.collect(), source)
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_network_parts_equal_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    stations = spark.read.parquet(f"{folder}/rail_stations.parquet").select("station_cd", "station_g_cd")
    links = spark.read.parquet(f"{folder}/rail_links.parquet").select("station_cd1", "station_cd2")
    parent = {}

    def find(code):
        parent.setdefault(code, code)
        while parent[code] != code:
            parent[code] = parent[parent[code]]
            code = parent[code]
        return code

    for a, b in stations.collect() + links.collect():
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    sizes = {}
    for code in parent:
        sizes[find(code)] = sizes.get(find(code), 0) + 1
    got = {r.id: (r.part, r.vertices) for r in rail.rail_network_parts_at(spark, folder).collect()}
    assert got == {code: (find(code), sizes[find(code)]) for code in parent}


def test_components_of_a_long_chain_and_a_hub(spark):
    from tablekit.operators.graph import connected_components
    edges = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 999) for i in range(50)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in [*range(500, 550), 999]}


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_people_graph_matches_sql(spark, request, which):
    from tablekit.plans import people
    folder = request.getfixturevalue(which)
    assert_same(people.people_graph_roles_at(spark, folder), folder, people.PEOPLE_GRAPH_ROLES_SQL)
