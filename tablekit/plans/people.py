"""Roles, relations, influence and circles in a graph of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.graph import build_graph, in_degrees, influence, triangle_counts
from tablekit.sources.tables import load


def people_graph_roles(people: DataFrame, relations: DataFrame) -> DataFrame:
    """``(kind, id, pos, count)``: people per role, and incoming relations per person.

    ``kind`` is ``role`` (id null) or ``in_degree``. Someone whom only relations mention has the role
    ``Missing``. Repeated relations and relations to oneself count.
    """
    graph = build_graph(people.select("id", "pos"), relations.select("src", "dst"), {"pos": "Missing"})
    roles = graph.vertices.groupBy("pos").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("role").alias("kind"), F.lit(None).cast("long").alias("id"), "pos", "count")
    degrees = (in_degrees(graph.edges, "count").withColumnRenamed("dst", "id")
               .join(graph.vertices, "id").select(F.lit("in_degree").alias("kind"), "id", "pos", "count"))
    return roles.unionByName(degrees)


def everyone(people: DataFrame, relations: DataFrame) -> DataFrame:
    """Each distinct id of ``people``, and those that only ``relations`` mention."""
    return (people.select("id").union(relations.select("src")).union(relations.select("dst"))
            .where("id IS NOT NULL").distinct())


def people_influence(people: DataFrame, relations: DataFrame) -> DataFrame:
    """``(id, name, influence)``: a person counts for more the more influential those who name them are.

    Every relation counts, whatever its kind. ``name`` is null for ids that ``people`` lacks.
    """
    names = people.groupBy("id").agg(F.any_value("name", ignoreNulls=True).alias("name"))
    ranked = influence(everyone(people, relations), relations.select("src", "dst").dropna())
    return ranked.join(names, "id", "left").select("id", "name", "influence")


def people_circles(people: DataFrame, relations: DataFrame) -> DataFrame:
    """``(id, acquaintances, triangles, closeness)``: how many of a person's acquaintances know each other.

    ``closeness`` is their share of all pairs, null for people with fewer than two acquaintances.
    """
    counts = triangle_counts(relations.select("src", "dst"))
    known, triangles = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return everyone(people, relations).join(counts, "id", "left").select(
        "id", known.alias("acquaintances"), triangles.alias("triangles"),
        F.when(known > 1, triangles / (known * (known - 1) / 2)).alias("closeness"))


def people_influence_at(spark: SparkSession, folder: str) -> DataFrame:
    return people_influence(load(spark, folder, "graph_people"), load(spark, folder, "graph_relations"))


def people_circles_at(spark: SparkSession, folder: str) -> DataFrame:
    return people_circles(load(spark, folder, "graph_people"), load(spark, folder, "graph_relations"))


def people_graph_roles_at(spark: SparkSession, folder: str) -> DataFrame:
    return people_graph_roles(load(spark, folder, "graph_people"), load(spark, folder, "graph_relations"))


PEOPLE_GRAPH_ROLES_SQL = """
WITH v AS (
  SELECT DISTINCT id, pos FROM graph_people
  UNION ALL
  SELECT DISTINCT id, 'Missing' FROM (SELECT src AS id FROM graph_relations UNION ALL SELECT dst FROM graph_relations) e
  WHERE id NOT IN (SELECT id FROM graph_people))
SELECT 'role' AS kind, CAST(NULL AS BIGINT) AS id, pos, count(*) AS count FROM v GROUP BY pos
UNION ALL
SELECT 'in_degree', v.id, v.pos, count(*) FROM graph_relations r JOIN v ON r.dst = v.id GROUP BY v.id, v.pos
"""

PEOPLE_CIRCLES_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_relations WHERE src <> dst),
e AS (SELECT a, b FROM p UNION ALL SELECT b, a FROM p),
k AS (SELECT a AS id, count(*) AS n FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS n FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN p ON p.a = x.b AND p.b = y.b GROUP BY x.a),
v AS (SELECT id FROM graph_people UNION SELECT src FROM graph_relations UNION SELECT dst FROM graph_relations)
SELECT v.id, coalesce(k.n, 0) AS acquaintances, coalesce(t.n, 0) AS triangles,
       CASE WHEN k.n > 1 THEN coalesce(t.n, 0) / (k.n * (k.n - 1) / 2) END AS closeness
FROM v LEFT JOIN k USING (id) LEFT JOIN t USING (id)
"""
