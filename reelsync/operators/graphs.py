"""Iterative graph algorithms built from joins and aggregations.

A membership graph is bipartite, with one distinct ``(member, team)`` row per edge; members are
neighbours if they share a team. It is never expanded into member pairs. Each iteration is written
to the scratch directory to truncate lineage, so a lost executor costs at most one iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.groups import skew_join
from reelsync.session import run_concurrently, compute_num_tasks
from reelsync.sources.scratch import materialize, new_scratch_path

# A node's edges are split into salt buckets of about this size, which are joined separately.
EDGES_PER_PIECE = 100_000
# Messages to the same node are combined map-side, so larger tasks shuffle less per iteration.
EDGES_PER_TASK = 2_000_000


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: its minimum neighbour, or that neighbour's if lower.

    Nodes are ordered by a seeded hash, so the ID distribution cannot slow down the contraction.
    """
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in "ab"
    )
    one_hop = materialize(
        edges.selectExpr(f"stack(2, a, {b}, b, {a}) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr("min(neighbour) AS near"))
    )
    two_hop = skew_join(
        one_hop.selectExpr("*", "near.id AS via"), one_hop.toDF("via", "far"), "via"
    )
    return two_hop.selectExpr("node", "least(near, far).id AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes in ``edges`` ``(a, b)``; labels are node IDs.

    Each iteration merges nearby nodes, which collapses a star in one step and shrinks even a
    chain by a constant factor (after Łącki, Mirrokni and Włodarczyk, "Connected components at scale
    via local contractions", 2018). Labels are then propagated through the merges in reverse order.
    """
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        for endpoint in "ab":
            edges = skew_join(
                edges, merges[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = materialize(
            edges.filter("new_a <> new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
    labels = merges.pop()
    for merge in reversed(merges):
        joined = skew_join(
            merge, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _salt_count_sql(degree: str) -> str:
    return f"({degree} DIV {EDGES_PER_PIECE} + 1)"


_PIECES = (
    f"pmod(xxhash64(team), {_salt_count_sql('member_degree')}) AS member_piece",
    f"pmod(xxhash64(member), {_salt_count_sql('team_degree')}) AS team_piece",
)


@contextmanager
def _partition_edges(edges: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield cached edges partitioned by member and by team, shuffled once for all iterations."""
    num_partitions = compute_num_tasks(
        edges.sparkSession, edges.count(), EDGES_PER_TASK
    )
    partitioned_edges = [
        edges.repartition(num_partitions, *keys).sortWithinPartitions(*keys).cache()
        for keys in (("member", "member_piece"), ("team", "team_piece"))
    ]
    try:
        yield partitioned_edges
    finally:
        for df in partitioned_edges:
            df.unpersist()


def _propagate_along_edges(
    nodes: DataFrame, edges: DataFrame, node: str, *values: str
) -> DataFrame:
    """Join ``nodes`` and their ``values`` to ``edges``, replicating each node per salt bucket."""
    salt_sql = f"explode(sequence(0, {_salt_count_sql('degree')} - 1)) AS {node}_piece"
    return edges.join(
        nodes.selectExpr(node, *values, salt_sql), [node, f"{node}_piece"]
    )


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(member, via, distance)`` for every member reachable from ``sources``.

    ``via`` is the minimum team shared with a member one hop closer. The breadth-first search
    expands each member and each team once, so a level shuffles only the edges it traverses.
    Neighbours are at most one level apart, so only the previous level is checked for visited nodes.
    """
    spark = memberships.sparkSession
    scratch_path = new_scratch_path(spark)
    edges = memberships
    degrees = {}
    for node in ("team", "member"):
        degrees[node] = memberships.groupBy(node).agg(
            F.expr(f"count(*) AS {node}_degree")
        )
        edges = skew_join(edges, degrees[node], node)
    team_type = dict(memberships.dtypes)["team"]
    level = sources.join(degrees["member"], "member", "left").selectExpr(
        "member", "nvl(member_degree, 0) AS degree", f"CAST(NULL AS {team_type}) AS via"
    )
    reader = spark.read.schema(level.schema)
    teams = memberships.limit(0)
    with _partition_edges(materialize(edges.selectExpr("*", *_PIECES))) as (
        by_member,
        by_team,
    ):
        for distance in count():
            level.write.parquet(f"{scratch_path}/distance={distance}")
            frontier = reader.parquet(f"{scratch_path}/distance={distance}")
            if frontier.isEmpty():
                break
            adjacent_teams = _propagate_along_edges(
                frontier, by_member, "member"
            ).selectExpr("team", "team_degree AS degree")
            teams = materialize(
                adjacent_teams.distinct().join(teams, "team", "left_anti")
            )
            level = (
                _propagate_along_edges(teams, by_team, "team")
                .groupBy("member", F.col("member_degree").alias("degree"))
                .agg(F.expr("min(team) AS via"))
                .join(frontier, "member", "left_anti")
            )
    levels = spark.read.schema(f"{level.schema.toDDL()}, distance int").parquet(
        scratch_path
    )
    return levels.drop("degree")


def walk_scores(
    memberships: DataFrame, jump: float = 0.15, tolerance: float = 0.005
) -> DataFrame:
    """Return ``(member, degree, score)``, the PageRank of a random walk through shared teams.

    ``jump`` is the probability of teleporting to a random member. The transition matrix has
    eigenvalues in [0, 1], so Chebyshev iteration needs about a third of the steps of power
    iteration. It stops when no residual exceeds ``tolerance * jump``, which bounds each score's
    relative error by ``tolerance``. Prefer numeric member and team IDs, as each step shuffles them.
    """
    spark = memberships.sparkSession

    def get_degrees(node: str) -> DataFrame:
        return materialize(
            memberships.groupBy(node).agg(F.expr(f"count(*) AS {node}_degree"))
        )

    members, teams = run_concurrently(
        spark, [lambda: get_degrees("member"), lambda: get_degrees("team")]
    )
    num_members, mean_degree = members.selectExpr(
        "count(*)", "avg(member_degree)"
    ).first()
    if not num_members:
        return members.selectExpr("member", "member_degree AS degree", "0D AS score")
    # Only the few nodes that span multiple salt buckets need their degree joined to their edges.
    edges = memberships
    for node, nodes in (("member", members), ("team", teams)):
        high_degree_nodes = materialize(
            nodes.filter(f"{node}_degree >= {EDGES_PER_PIECE}")
        )
        edges = skew_join(edges, high_degree_nodes, node, "left").fillna(
            0, f"{node}_degree"
        )
    # Scores are scaled to a mean of 1. The initial estimate is exact if the walk mixes in one step.
    initial_scores = members.selectExpr(
        "member",
        "member_degree AS degree",
        f"{jump}D + {1 - jump}D * member_degree / {mean_degree}D AS score",
    )
    scores = _solve_random_walk(
        edges.selectExpr("member", "team", *_PIECES), initial_scores, jump, tolerance
    )
    return scores.selectExpr("member", "degree", f"score / {num_members} AS score")


def _solve_random_walk(
    edges: DataFrame, initial_scores: DataFrame, jump: float, tolerance: float
) -> DataFrame:
    """Run Chebyshev iteration to convergence, partitioning the edges once per direction."""
    centre, radius = (1 + jump) / 2, (1 - jump) / 2
    ratio = radius / centre
    momentum = 0.0
    gain = 1 / centre
    state = initial_scores.selectExpr("*", "0D AS step")
    with _partition_edges(edges) as (by_member, by_team):
        while True:
            contributions = state.selectExpr(
                "member", "degree", "(score + step) / degree AS share"
            )
            per_team = (
                _propagate_along_edges(contributions, by_member, "member", "share")
                .groupBy("team")
                .agg(
                    F.expr("sum(share) / count(*) AS share"),
                    F.expr("count(*) AS degree"),
                )
            )
            inflow = (
                _propagate_along_edges(per_team, by_team, "team", "share")
                .groupBy("member")
                .sum("share")
            )
            state = materialize(
                state.join(inflow.toDF("member", "inflow"), "member")
                .withColumn(
                    "residual", F.expr(f"{jump}D + {1 - jump}D * inflow - score - step")
                )
                .selectExpr(
                    "member",
                    "degree",
                    f"abs(residual) > {tolerance * jump}D AS unsettled",
                    "score + step AS score",
                    f"{momentum}D * step + {gain}D * residual AS step",
                )
            )
            if state.filter("unsettled").isEmpty():
                return state.drop("unsettled", "step")
            previous_ratio, ratio = ratio, 1 / (2 * centre / radius - ratio)
            momentum, gain = ratio * previous_ratio, 2 * ratio / radius
