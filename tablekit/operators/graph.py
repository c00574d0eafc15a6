"""Property graphs as two DataFrames, and iterative path search over them.

A graph is ``vertices(id, name, ...)`` plus ``edges(src, dst, weight, ...)``. Edges may be
parallel; vertex ids are unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def both_directions(pairs: DataFrame, a: str, b: str, weight: int, *carry: Column) -> DataFrame:
    """Two directed edges ``a -> b`` and ``b -> a`` per input row, with ``weight`` and extra columns.

    Both structs alias their fields to ``src`` and ``dst`` so ``inline`` yields named columns.
    """
    forward = F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
    backward = F.struct(F.col(b).alias("src"), F.col(a).alias("dst"))
    return pairs.select(F.inline(F.array(forward, backward)),
                        F.lit(weight).cast("int").alias("weight"), *carry)


def complete_vertices(vertices: DataFrame, edges: DataFrame, defaults: dict) -> DataFrame:
    """``vertices`` plus one default vertex for every edge endpoint that has no vertex row."""
    endpoints = (edges.select(F.col("src").alias("id"))
                 .unionByName(edges.select(F.col("dst").alias("id")))
                 .distinct())
    missing = endpoints.join(vertices.select("id"), "id", "left_anti")
    filler = missing.select("id", *[F.lit(v).cast(vertices.schema[k].dataType).alias(k)
                                    for k, v in defaults.items()])
    return vertices.unionByName(filler)


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: dict) -> Graph:
    """A graph whose vertex table covers every edge endpoint; ``defaults`` fill missing vertices.

    Vertex rows repeated with the same id collapse to one; parallel edges stay.
    """
    return Graph(complete_vertices(vertices.dropDuplicates(["id"]), edges, defaults), edges)


def count_vertices(graph: Graph, predicate: Column, name: str = "vertices") -> DataFrame:
    """One-row count of the vertices whose attributes match ``predicate``."""
    return graph.vertices.where(predicate).agg(F.count(F.lit(1)).alias(name))


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """Incoming edges per vertex (parallel edges counted); vertices with none are absent."""
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias(name))


def subgraph(graph: Graph, edge_predicate: Column, vertex_predicate: Column | None = None) -> Graph:
    """Keep matching edges; keep every vertex unless ``vertex_predicate`` is given, in which case
    edges whose endpoints were dropped go too."""
    edges = graph.edges.where(edge_predicate)
    if vertex_predicate is None:
        return Graph(graph.vertices, edges)
    vertices = graph.vertices.where(vertex_predicate)
    ids = vertices.select("id")
    edges = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                  .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(vertices, edges)


def shortest_costs(graph: Graph, source, max_hops: int = 20) -> DataFrame:
    """``(id, cost)``: least total weight from ``source`` to every vertex within ``max_hops`` edges.

    The search of ``shortest_paths`` without routes: a round carries two numbers per vertex.
    """
    checkpoint_root(graph.edges.sparkSession)
    edges = (graph.edges.groupBy("src", "dst").agg(F.min("weight").cast("long").alias("weight"))
             .checkpoint())
    costs = (graph.vertices.where(F.col("id") == F.lit(source))
             .select("id", F.lit(0).cast("long").alias("cost"), F.lit(True).alias("changed")).checkpoint())
    for _ in range(max_hops):
        step = (costs.where("changed").join(edges, F.col("id") == F.col("src"))
                .select(F.col("dst").alias("id"), (F.col("cost") + F.col("weight")).alias("cost"),
                        F.lit(True).alias("changed")))
        changes = Observation()
        # An old cost sorts before an equal new one, so only a lower cost marks a change.
        costs = (costs.withColumn("changed", F.lit(False)).unionByName(step)
                 .groupBy("id").agg(F.min(F.struct("cost", "changed")).alias("best"))
                 .select("id", "best.*")
                 .observe(changes, F.count_if("changed").alias("changed")).checkpoint())
        if not changes.get["changed"]:
            break
    return costs.select("id", "cost")


def shortest_paths(graph: Graph, source, max_hops: int = 20, goal=None) -> DataFrame:
    """Best route from ``source`` to every vertex reachable within ``max_hops`` edges.

    Returns ``(id, name, cost long, hops int, path string)``. Routes compare by least total
    weight, then fewest edges, then the smallest sequence of vertex ids (element by element).
    ``path`` joins with ``->`` the source's name and the name of every vertex reached by an edge
    of positive weight; zero-weight edges (transfers) add no name but still count as an edge.
    With a ``goal``, only its row is sure to be the best: routes that already cost more than the best
    one to the goal are followed no further (weights are never negative).

    Hop-bounded Bellman-Ford: round r relaxes the out-edges of the vertices whose label changed
    in round r-1 and reduces the old labels together with the new candidates to the minimum
    per vertex in one aggregate (combined before the shuffle); a vertex changes only on strict
    improvement. The search does not stop when some
    target is first reached, since a later, longer route through zero-weight edges can be
    cheaper; it stops when no label changes or after ``max_hops`` rounds. Labels are
    checkpointed to the shared checkpoint folder every round, which cuts the lineage, so the
    plan stays small and a lost executor repeats only the current round; the number of changed
    labels is observed while that checkpoint is written, so each round is a single job.
    """
    spark = graph.vertices.sparkSession
    checkpoint_root(spark)
    names = graph.vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    # Edges are hash-partitioned by source once and cached, so each round's join shuffles only
    # the (small) frontier, never the edge list again.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (graph.edges.select("src", "dst", F.col("weight").cast("long").alias("weight"))
             .join(names, "dst", "left")
             .withColumn("dst_name", F.coalesce("dst_name", F.lit("")))
             .repartition(partitions, "src")
             .persist())
    labels = (graph.vertices.where(F.col("id") == F.lit(source))
              .select("id", "name",
                      F.lit(0).cast("long").alias("cost"), F.lit(0).alias("hops"),
                      F.array(F.col("id")).alias("seq"), F.col("name").alias("path"),
                      F.lit(True).alias("changed"))
              .checkpoint())
    goal_cost = None
    try:
        for _ in range(max_hops):
            frontier = labels.where("changed").drop("changed", "name")
            if goal_cost is not None:
                frontier = frontier.where(F.col("cost") <= goal_cost)
            step = frontier.join(edges, frontier["id"] == edges["src"], "inner").select(
                F.col("dst").alias("id"),
                F.col("dst_name").alias("name"),
                (F.col("cost") + F.col("weight")).alias("cost"),
                (F.col("hops") + 1).alias("hops"),
                F.concat(F.col("seq"), F.array(F.col("dst"))).alias("seq"),
                F.when(F.col("weight") > 0, F.concat_ws("->", F.col("path"), F.col("dst_name")))
                 .otherwise(F.col("path")).alias("path"))
            # Old labels and new candidates meet in one aggregate per vertex. ``fresh`` sorts
            # after the old label, so an old label wins a tie and only a strictly better
            # candidate marks the vertex as changed.
            old = labels.select("id", "name", "cost", "hops", "seq", "path",
                                F.lit(False).alias("fresh"))
            best = (old.unionByName(step.withColumn("fresh", F.lit(True)))
                    .groupBy("id")
                    .agg(F.min(F.struct("cost", "hops", "seq", "fresh", "path", "name")).alias("b")))
            changes = Observation()
            labels = (best.select("id", "b.name", "b.cost", "b.hops", "b.seq", "b.path",
                                  F.col("b.fresh").alias("changed"))
                      .observe(changes, F.count_if("changed").alias("changed"),
                               F.min(F.when(F.col("id") == F.lit(goal), F.col("cost"))).alias("goal"))
                      .checkpoint())
            goal_cost = changes.get["goal"]
            if changes.get["changed"] == 0:
                break
        return labels.select("id", "name", "cost", F.col("hops").cast("int").alias("hops"), "path")
    finally:
        edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex that an edge joins to another one.

    ``edges`` holds ``src`` and ``dst`` as integers; their direction does not matter. ``component``
    is the smallest id that a vertex can reach. Vertices without an edge, or with an edge only to
    themselves, have no row.

    Each round hangs the larger neighbours of a vertex, then the smaller ones, onto the smallest
    neighbour. The number of rounds grows with the logarithm of a component's size, not with its
    diameter. Rounds only take minima per vertex, so the neighbours of a hub are never collected,
    and each is checkpointed to the shared folder, so a lost executor repeats one round.
    """
    checkpoint_root(edges.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("src").agg(F.min("dst").alias("low"))

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        state = Observation()
        stored = (pairs.distinct()
                  .observe(state, F.count(F.lit(1)).alias("rows"),
                           F.bit_xor(F.xxhash64("src", "dst")).alias("mark"))
                  .checkpoint())
        return stored, (state.get["rows"], state.get["mark"])

    pairs, before = settle(edges.where("src != dst")
                           .select(F.greatest("src", "dst").alias("src"),
                                   F.least("src", "dst").alias("dst")))
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Larger neighbours go to the smallest vertex around, itself included.
        up = (both.join(smallest(both), "src").where(F.col("dst") > F.col("src"))
              .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        # Smaller neighbours, and the vertex itself, go to the smallest of them.
        low = smallest(up)
        down = (up.join(low, "src").where("dst != low")
                .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        pairs, after = settle(down.unionByName(low.select("src", F.col("low").alias("dst"))))
        if after == before:
            break
        before = after
    roots = pairs.select("dst", "dst").toDF("src", "dst").distinct()
    return pairs.unionByName(roots).toDF("id", "component")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` for every vertex that an edge joins to another one.

    Direction, repeated edges and edges to oneself do not matter. Each edge is directed from the vertex
    with fewer neighbours to the one with more. No vertex then has more outgoing edges than about the
    square root of twice their number, so a hub does not produce all pairs of its neighbours.
    """
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    for end in ("a", "b"):
        pairs = pairs.join(degrees.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"{end}_rank")), end)
    directed = pairs.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
    second = directed.select("low", F.col("high").alias("third"))
    closing = directed.select(F.col("low").alias("high"), F.col("high").alias("third"))
    triangles = (directed.join(second, "low").where("high < third").join(closing, ["high", "third"])
                 .select(F.explode(F.array("low.id", "high.id", "third.id")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return degrees.join(triangles, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
              rounds_per_job: int = 8) -> DataFrame:
    """``(id, influence)`` of all ``vertices``: how often a walk along ``edges`` visits each of them.

    With probability ``1 - damping``, and wherever no edge leads on, the walk goes on at any vertex.
    Repeated edges and edges to oneself count. All values add up to 1; together they differ from the exact
    ones by at most ``tolerance``.

    What vertices without outgoing edges hand to all others is the same for everyone. So a plain sum over
    incoming edges is iterated, and scaled at the end. After ``rounds_per_job`` rounds its last two changes
    mostly point the same way; then all changes still to come are estimated from them and added at once.
    """
    checkpoint_root(vertices.sparkSession)
    shares = edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    weighted = edges.join(shares, "src").select("src", "dst", "share").repartition("src").persist()
    start = vertices.select("id", F.lit(1.0).alias("score")).checkpoint()

    def passed_on(scores: DataFrame) -> DataFrame:
        return (weighted.join(scores, F.col("src") == F.col("id"))
                .select(F.col("dst").alias("id"), (F.col("score") * F.col("share")).alias("score")))

    scores, last_change = start.withColumn("score", F.lit(1 / (1 - damping))), None
    change, earlier_change = F.col("score") - F.col("before"), F.col("before") - F.col("earlier")
    try:
        while True:
            for _ in range(rounds_per_job - 2):
                scores = start.unionByName(passed_on(scores)).groupBy("id").agg(F.sum("score").alias("score"))
            scores = scores.withColumn("before", F.lit(0.0)).checkpoint()
            for _ in range(2):
                state = Observation()
                kept = scores.select("id", F.lit(1.0).alias("score"), F.col("score").alias("before"),
                                     F.col("before").alias("earlier"))
                scores = (kept.unionByName(passed_on(scores), allowMissingColumns=True).groupBy("id")
                          .agg(F.sum("score").alias("score"), F.max("before").alias("before"), F.max("earlier").alias("earlier"))
                          .observe(state, F.count(F.lit(1)).alias("vertices"), F.sum("score").alias("total"),
                                   F.sum("before").alias("before"), F.sum(F.abs(change)).alias("change"),
                                   F.sum(change * earlier_change).alias("along"),
                                   F.sum(earlier_change * earlier_change).alias("length")).checkpoint())
            sums = state.get
            if not sums["vertices"] or 2 * sums["change"] * damping / (1 - damping) <= tolerance * sums["total"]:
                break
            # A change shrinks by the damping at least. An estimate that made things worse is left to settle.
            ratio = min(max(sums["along"] / sums["length"], 0.0), damping) if sums["length"] else 0.0
            if last_change is not None and sums["change"] >= last_change:
                ratio = 0.0
            last_change = sums["change"]
            scores = scores.select("id", F.greatest(F.lit(1.0), F.col("score") + change * F.lit(ratio / (1 - ratio))).alias("score"))
        # One step of the walk from the scaled scores before: what the edges don't pass on is shared by all.
        before, count = sums["before"] or 1.0, sums["vertices"] or 1
        shared = (1 - (sums["total"] or 0.0) / before + count / before) / count
        return scores.select("id", ((F.col("score") - 1) / F.lit(before) + F.lit(shared)).alias("influence"))
    finally:
        weighted.unpersist()
