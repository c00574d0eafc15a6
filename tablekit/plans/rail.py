"""Rail network: edge lists, vertex table, station statistics and fewest-stops routes.

``rail_stations`` has one row per station on a line (copies share ``station_cd``); stations of
one interchange share ``station_g_cd``. ``rail_links`` lists adjacent stations on a line.

The route graph has a cost-1 edge each way per link and a cost-0 edge each way between a
station and its group code when they differ, so changing lines inside an interchange is free
but still counts as an edge. Link endpoints and group codes missing from ``rail_stations``
become vertices with an empty name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.graph import (Graph, both_directions, complete_vertices,
                                      connected_components, shortest_costs, shortest_paths)
from tablekit.operators.places import nearest_of_another_group
from tablekit.operators.time_joins import overlapping_pairs
from tablekit.sources.tables import load

SELECTED_LINES = (28001, 28010)
MAX_HOPS = 20
TRANSFER_LINE = -1


def distinct_stations(stations: DataFrame) -> DataFrame:
    """One row per ``station_cd``: repeated station rows are exact copies, so removing
    duplicate rows keeps one of each."""
    return stations.distinct()


def two_way_link_edges(links: DataFrame) -> DataFrame:
    """``(src, dst, weight=1, line_cd)``: both directions of every link row, repeats kept."""
    return both_directions(links, "station_cd1", "station_cd2", 1, F.col("line_cd"))


def transfer_edges(stations: DataFrame) -> DataFrame:
    """``(src, dst, weight=0, line_cd=-1)`` both ways between a station and its group code."""
    grouped = distinct_stations(stations).where(F.col("station_g_cd") != F.col("station_cd"))
    return both_directions(grouped, "station_cd", "station_g_cd", 0,
                           F.lit(TRANSFER_LINE).cast("long").alias("line_cd"))


def rail_graph_vertices(stations: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, name, line_cd, known)``: every station, plus codes only links or groups mention."""
    known = distinct_stations(stations).select(
        F.col("station_cd").alias("id"), F.col("station_name").alias("name"), "line_cd",
        F.lit(True).alias("known"))
    mentioned = (links.select(F.col("station_cd1").alias("src"), F.col("station_cd2").alias("dst"))
                 .unionByName(stations.select(F.col("station_g_cd").alias("src"),
                                              F.col("station_g_cd").alias("dst"))))
    return complete_vertices(known, mentioned, {"name": "", "line_cd": None, "known": False})


def selected_lines_subgraph(stations: DataFrame, links: DataFrame,
                            lines: tuple[int, int] = SELECTED_LINES) -> DataFrame:
    """Link edges on lines ``lines[0]..lines[1]`` (inclusive, repeats kept) plus every transfer edge."""
    lo, hi = lines
    on_lines = two_way_link_edges(links).where(F.col("line_cd").between(lo, hi))
    return on_lines.unionByName(transfer_edges(stations))


def route_graph(stations: DataFrame, links: DataFrame,
                lines: tuple[int, int] | None = None) -> Graph:
    """The route graph over all vertices; link edges limited to ``lines`` when given."""
    edges = (two_way_link_edges(links) if lines is None
             else two_way_link_edges(links).where(F.col("line_cd").between(*lines)))
    edges = edges.unionByName(transfer_edges(stations))
    vertices = rail_graph_vertices(stations, links).select(
        "id", F.coalesce("name", F.lit("")).alias("name"))
    return Graph(vertices, edges)


def rail_shortest_paths(stations: DataFrame, links: DataFrame, source: int,
                        lines: tuple[int, int] | None = None, max_hops: int = MAX_HOPS) -> DataFrame:
    """``(id, name, cost, hops, path)`` for every vertex reachable from ``source``."""
    return shortest_paths(route_graph(stations, links, lines), source, max_hops)


def rail_route(stations: DataFrame, links: DataFrame, start: int, goal: int,
               lines: tuple[int, int] = SELECTED_LINES, max_hops: int = MAX_HOPS) -> DataFrame:
    """The best route's row for ``goal``, or no row when it is not reachable within ``max_hops``."""
    paths = shortest_paths(route_graph(stations, links, lines), start, max_hops, goal)
    return paths.where(F.col("id") == F.lit(goal))


def stations_by_stops(stations: DataFrame, links: DataFrame, source: int,
                      max_hops: int = MAX_HOPS) -> DataFrame:
    """``(cost, stations)``: reached vertices per least cost from ``source``, all lines."""
    costs = shortest_costs(route_graph(stations, links), source, max_hops)
    return costs.groupBy("cost").agg(F.count(F.lit(1)).alias("stations"))


def rail_network_parts(stations: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, part, vertices)`` for every station and group code: the smallest code reachable over
    links and interchanges of any line, in any number of steps, and how many codes share it."""
    pairs = (links.select(F.col("station_cd1").alias("src"), F.col("station_cd2").alias("dst"))
             .unionByName(stations.select(F.col("station_cd").alias("src"),
                                          F.col("station_g_cd").alias("dst"))))
    codes = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    parts = (codes.join(connected_components(pairs), "id", "left")
             .select("id", F.coalesce("component", "id").alias("part")))
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("vertices"))
    return parts.join(sizes, "part").select("id", "part", "vertices")


def station_in_degrees(links: DataFrame) -> DataFrame:
    """``(station_cd, in_degree)``: link rows read as directed ``station_cd1 -> station_cd2``."""
    return (links.groupBy(F.col("station_cd2").alias("station_cd"))
            .agg(F.count(F.lit(1)).alias("in_degree")))


def count_stations_by_status(stations: DataFrame) -> DataFrame:
    """``(e_status, stations)``: distinct station codes per operating status (null included)."""
    return (stations.groupBy("e_status")
            .agg(F.countDistinct("station_cd").alias("stations")))


def line_station_counts(stations: DataFrame, links: DataFrame) -> DataFrame:
    """``(line_cd, stations, links)`` for every line in either table; 0 where a table has none."""
    per_line_stations = (stations.groupBy("line_cd")
                         .agg(F.countDistinct("station_cd").alias("stations")))
    per_line_links = (links.groupBy("line_cd")
                      .agg(F.countDistinct("station_cd1", "station_cd2").alias("links")))
    return (per_line_stations.join(per_line_links, "line_cd", "full_outer")
            .select("line_cd",
                    F.coalesce("stations", F.lit(0)).cast("long").alias("stations"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links")))


def interchange_groups(stations: DataFrame) -> DataFrame:
    """``(station_g_cd, stations, lines)`` for group codes shared by two or more stations."""
    return (distinct_stations(stations)
            .groupBy("station_g_cd")
            .agg(F.countDistinct("station_cd").alias("stations"),
                 F.countDistinct("line_cd").alias("lines"))
            .where(F.col("stations") >= 2))


# ---------------------------------------------------------------- over a folder of tables

def interchange_periods(stations: DataFrame) -> DataFrame:
    """``(station_g_cd, station_cd1, station_cd2, open_from, closed_from)``: when two stations of an
    interchange were both open. ``closed_from`` is null while they still are.

    Planned stations, closed ones without a closing date and those with an unreadable date are left out.
    """
    def date(text: str):
        return F.when(F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))

    still_open = F.coalesce("close_ymd", F.lit("")) == ""
    opened = (distinct_stations(stations).select(
        "station_g_cd", "station_cd", date("open_ymd").alias("open_from"), date("close_ymd").alias("closed_from"),
        still_open.alias("still_open"), "e_status")
        .where((F.coalesce("e_status", F.lit(0)) != 1) & F.col("open_from").isNotNull()
               & F.when(F.col("still_open"), F.coalesce("e_status", F.lit(0)) != 2)
               .otherwise(F.coalesce(F.col("closed_from") > F.col("open_from"), F.lit(False)))))
    return overlapping_pairs(opened, "station_g_cd", "station_cd", "open_from", "closed_from")


def nearest_alternative_station(stations: DataFrame) -> DataFrame:
    """``(station_cd, alternative_cd, distance_km)``: for each open station the nearest open one outside its
    interchange.

    Stations without usable coordinates are neither asked for nor offered.
    """
    placed = (distinct_stations(stations.select("station_cd", "station_g_cd", "lon", "lat", "e_status"))
              .where("e_status = 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"))
    return (nearest_of_another_group(placed.select(F.col("station_cd").alias("id"),
                                                   F.col("station_g_cd").alias("group"), "lon", "lat"))
            .toDF("station_cd", "alternative_cd", "distance_km"))


def nearest_alternative_station_at(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_alternative_station(load(spark, folder, "rail_stations"))


def interchange_periods_at(spark: SparkSession, folder: str) -> DataFrame:
    return interchange_periods(load(spark, folder, "rail_stations"))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "rail_stations"), load(spark, folder, "rail_links")


def default_source(stations: DataFrame) -> int:
    """The smallest station code: a fixed, data-derived start for the network-wide searches."""
    return stations.agg(F.min("station_cd")).first()[0]


def default_route_ends(stations: DataFrame, lines: tuple[int, int] = SELECTED_LINES) -> tuple[int, int]:
    """First and last station code of the lowest chosen line present: a route along one line,
    free to use transfers, as the default question."""
    on_lines = stations.where(F.col("line_cd").between(*lines))
    first_line = on_lines.agg(F.min("line_cd")).first()[0]
    ends = (on_lines.where(F.col("line_cd") == F.lit(first_line))
            .agg(F.min("station_cd").alias("start"), F.max("station_cd").alias("goal")).first())
    return ends.start, ends.goal


def two_way_link_edges_at(spark: SparkSession, folder: str) -> DataFrame:
    return two_way_link_edges(load(spark, folder, "rail_links"))


def transfer_edges_at(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_edges(load(spark, folder, "rail_stations"))


def rail_graph_vertices_at(spark: SparkSession, folder: str) -> DataFrame:
    return rail_graph_vertices(*_tables(spark, folder))


def selected_lines_subgraph_at(spark: SparkSession, folder: str) -> DataFrame:
    return selected_lines_subgraph(*_tables(spark, folder))


def station_in_degrees_at(spark: SparkSession, folder: str) -> DataFrame:
    return station_in_degrees(load(spark, folder, "rail_links"))


def count_stations_by_status_at(spark: SparkSession, folder: str) -> DataFrame:
    return count_stations_by_status(load(spark, folder, "rail_stations"))


def line_station_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return line_station_counts(*_tables(spark, folder))


def interchange_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    return interchange_groups(load(spark, folder, "rail_stations"))


def rail_shortest_paths_at(spark: SparkSession, folder: str) -> DataFrame:
    stations, links = _tables(spark, folder)
    return rail_shortest_paths(stations, links, default_source(stations))


def rail_network_parts_at(spark: SparkSession, folder: str) -> DataFrame:
    return rail_network_parts(load(spark, folder, "rail_stations"), load(spark, folder, "rail_links"))


def stations_by_stops_at(spark: SparkSession, folder: str) -> DataFrame:
    stations, links = _tables(spark, folder)
    return stations_by_stops(stations, links, default_source(stations))


def rail_route_at(spark: SparkSession, folder: str) -> DataFrame:
    stations, links = _tables(spark, folder)
    start, goal = default_route_ends(stations)
    return rail_route(stations, links, start, goal)


# ---------------------------------------------------------------- DuckDB statements of the same results

TWO_WAY_LINK_EDGES_SQL = """
SELECT station_cd1 AS src, station_cd2 AS dst, 1 AS weight, line_cd FROM rail_links
UNION ALL
SELECT station_cd2, station_cd1, 1, line_cd FROM rail_links
"""

_STATIONS = "(SELECT DISTINCT ON (station_cd) * FROM rail_stations ORDER BY station_cd)"

TRANSFER_EDGES_SQL = f"""
SELECT station_cd AS src, station_g_cd AS dst, 0 AS weight, CAST(-1 AS BIGINT) AS line_cd
FROM {_STATIONS} s WHERE station_g_cd <> station_cd
UNION ALL
SELECT station_g_cd, station_cd, 0, -1 FROM {_STATIONS} s WHERE station_g_cd <> station_cd
"""

RAIL_GRAPH_VERTICES_SQL = f"""
SELECT station_cd AS id, station_name AS name, line_cd, true AS known FROM {_STATIONS} s
UNION ALL
SELECT id, '', CAST(NULL AS BIGINT), false FROM (
  SELECT station_cd1 AS id FROM rail_links UNION SELECT station_cd2 FROM rail_links
  UNION SELECT station_g_cd FROM rail_stations) c
WHERE id NOT IN (SELECT station_cd FROM rail_stations)
"""

SELECTED_LINES_SUBGRAPH_SQL = f"""
SELECT * FROM ({TWO_WAY_LINK_EDGES_SQL}) e WHERE line_cd BETWEEN 28001 AND 28010
UNION ALL
{TRANSFER_EDGES_SQL}
"""

STATION_IN_DEGREES_SQL = """
SELECT station_cd2 AS station_cd, count(*) AS in_degree FROM rail_links GROUP BY station_cd2
"""

COUNT_STATIONS_BY_STATUS_SQL = """
SELECT e_status, count(DISTINCT station_cd) AS stations FROM rail_stations GROUP BY e_status
"""

LINE_STATION_COUNTS_SQL = """
WITH s AS (SELECT line_cd, count(DISTINCT station_cd) AS n FROM rail_stations GROUP BY line_cd),
l AS (SELECT line_cd, count(DISTINCT (station_cd1, station_cd2)) AS n FROM rail_links GROUP BY line_cd)
SELECT coalesce(s.line_cd, l.line_cd) AS line_cd, coalesce(s.n, 0) AS stations, coalesce(l.n, 0) AS links
FROM s FULL OUTER JOIN l ON s.line_cd = l.line_cd
"""

INTERCHANGE_GROUPS_SQL = f"""
SELECT station_g_cd, count(DISTINCT station_cd) AS stations, count(DISTINCT line_cd) AS lines
FROM {_STATIONS} s GROUP BY station_g_cd HAVING count(DISTINCT station_cd) >= 2
"""

STATIONS_BY_STOPS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src, dst, weight FROM ({TWO_WAY_LINK_EDGES_SQL}) a
  UNION ALL
  SELECT src, dst, weight FROM ({TRANSFER_EDGES_SQL}) b),
r(id, cost, hops) AS (
  SELECT min(station_cd), CAST(0 AS BIGINT), 0 FROM rail_stations
  UNION
  SELECT e.dst, r.cost + e.weight, r.hops + 1 FROM r JOIN e ON r.id = e.src WHERE r.hops < 20),
best AS (SELECT id, min(cost) AS cost FROM r GROUP BY id)
SELECT cost, count(*) AS stations FROM best GROUP BY cost
"""

INTERCHANGE_PERIODS_SQL = f"""
WITH s AS (
  SELECT station_g_cd, station_cd, e_status, coalesce(close_ymd, '') AS c,
         CASE WHEN regexp_full_match(open_ymd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(open_ymd AS DATE) END AS a,
         CASE WHEN regexp_full_match(close_ymd, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(close_ymd AS DATE) END AS b
  FROM {_STATIONS}),
o AS (SELECT * FROM s WHERE coalesce(e_status, 0) <> 1 AND a IS NOT NULL AND (c = '' OR b > a)
      AND NOT (coalesce(e_status, 0) = 2 AND c = ''))
SELECT x.station_g_cd, x.station_cd AS station_cd1, y.station_cd AS station_cd2,
       greatest(x.a, y.a) AS open_from, least(x.b, y.b) AS closed_from
FROM o x JOIN o y ON x.station_g_cd = y.station_g_cd AND x.station_cd < y.station_cd
WHERE greatest(x.a, y.a) < coalesce(least(x.b, y.b), DATE '9999-01-01')
"""

NEAREST_ALTERNATIVE_STATION_SQL = """
WITH s AS (SELECT DISTINCT station_cd, station_g_cd, radians(lon) AS lon, radians(lat) AS lat FROM rail_stations
           WHERE e_status = 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
d AS (SELECT a.station_cd, b.station_cd AS alternative_cd,
             2 * 6371 * asin(least(1, sqrt(power(sin((a.lat - b.lat) / 2), 2)
                 + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
      FROM s a LEFT JOIN s b ON a.station_g_cd <> b.station_g_cd)
SELECT station_cd, alternative_cd, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY station_cd ORDER BY round(distance_km, 9), alternative_cd) = 1
"""
