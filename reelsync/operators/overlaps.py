"""Exact set overlap joins that avoid generating every pair of sets with one element in common."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.groups import join_one_to_many, skew_join, with_group_totals
from reelsync.operators.ordering import with_position
from reelsync.sources.scratch import materialize

MIN_TEAM_SIZE = 3


def _num_buckets_sql(size_sql: str) -> str:
    """Return SQL for a team's hash bucket count: one bucket per 8 to 16 members."""
    return f"shiftleft(1L, greatest(length(bin({size_sql})) - 4, 0))"


def generate_candidate_pairs(memberships: DataFrame) -> DataFrame:
    """Generate a superset of the team pairs with Jaccard similarity of at least 0.5.

    The smaller team comes first in each pair, and the result may contain duplicates.

    Uses prefix filtering. Similar teams share at least two thirds of the smaller team and half of
    the larger. With members sorted by ascending frequency, the first ``parts + 1`` shared members
    therefore lie in both prefixes, and two of them fall into the same hash bucket. These member
    pairs are the join signatures: a team has only a few per member, and one frequent member alone
    never produces a match. A positional filter (``reach``) requires enough remaining members in
    both teams to meet the overlap threshold. Frequent signatures are salted.
    """
    ranked_members = with_position(
        with_group_totals(
            memberships, ["member"], "team", F.expr("count(*) AS n_teams")
        ),
        order=["n_teams", "member"],
        group=["team"],
    )
    bucket_counts = f"array_distinct(array({_num_buckets_sql('size')}, {_num_buckets_sql('(size + 1) DIV 2')}))"
    in_smaller_prefix = (
        f"parts = {_num_buckets_sql('size')} AND position <= size DIV 3 + parts + 1"
    )
    signatures = materialize(
        ranked_members.selectExpr("*", f"explode({bucket_counts}) AS parts")
        .filter("position <= size DIV 2 + parts + 1")
        .groupBy("team", "size", "parts", F.expr("pmod(xxhash64(member), parts)"))
        .agg(
            F.expr(
                f"collect_list(struct(member, position, {in_smaller_prefix} AS as_smaller)) AS early"
            )
        )
        .selectExpr("*", "explode(early) AS one")
        .selectExpr("*", "explode(early) AS other")
        .filter("one.member < other.member")
        .selectExpr(
            "xxhash64(parts, one.member, other.member) AS couple",
            "team",
            "size",
            "parts + 1 + size - greatest(one.position, other.position) AS reach",
            "one.as_smaller AND other.as_smaller AS as_smaller",
        )
    )
    smaller_teams, larger_teams = (
        df.selectExpr(
            "couple",
            f"team AS {side}",
            f"size AS size_{side}",
            f"reach AS reach_{side}",
        )
        for df, side in ((signatures.filter("as_smaller"), "a"), (signatures, "b"))
    )
    return (
        join_one_to_many(smaller_teams, larger_teams, "couple")
        .filter(
            "(size_a < size_b OR (size_a = size_b AND a < b)) AND size_b <= 2 * size_a"
        )
        .filter("3 * least(reach_a, reach_b) >= size_a + size_b")
        .selectExpr("a", "b", "size_a + size_b AS sizes")
    )


def find_similar_teams(memberships: DataFrame) -> DataFrame:
    """Return ``(a, b, n_shared, similarity)`` for team pairs with Jaccard similarity >= 0.5.

    ``memberships`` has distinct rows ``(member, team)``. Teams with fewer than three members are
    excluded. Teams with identical members are compared once, represented by the lowest team id.
    """
    fingerprints = (
        memberships.groupBy("team")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(1, member)) AS high_bits"),
            F.expr("bit_xor(xxhash64(2, member)) AS low_bits"),
        )
        .filter(f"size >= {MIN_TEAM_SIZE}")
    )
    fingerprint_cols = ["size", "high_bits", "low_bits"]
    teams = materialize(
        with_group_totals(
            fingerprints, fingerprint_cols, "team", F.expr("min(team) AS lead")
        ).selectExpr("team", "size", "lead")
    )
    canonical_memberships = skew_join(
        memberships, teams.filter("team = lead").drop("lead"), "team"
    )
    candidates = generate_candidate_pairs(canonical_memberships).distinct()
    members_a = skew_join(
        memberships.selectExpr("team AS a", "member"), candidates, "a"
    )
    similar_pairs = (
        skew_join(
            members_a, memberships.selectExpr("team AS b", "member"), ["b", "member"]
        )
        .groupBy("a", "b", "sizes")
        .agg(F.expr("count(*) AS n_shared"))
        .filter("3 * n_shared >= sizes")
        .selectExpr("a AS lead_a", "b AS lead_b", "n_shared", "sizes")
    )
    identical_pairs = teams.filter("team <> lead").selectExpr(
        "lead", "lead", "size", "2 * size"
    )
    pairs = similar_pairs.union(identical_pairs.distinct())
    for side in "ab":
        team_mapping = teams.selectExpr(f"lead AS lead_{side}", f"team AS {side}")
        pairs = join_one_to_many(pairs, team_mapping, f"lead_{side}")
    return pairs.filter("lead_a <> lead_b OR a < b").selectExpr(
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "n_shared",
        "n_shared / (sizes - n_shared) AS similarity",
    )


def _aggregate_member_pairs(
    pruned_memberships: DataFrame, left_role: str, right_role: str
) -> DataFrame:
    """Return totals per pair and the ``(team, member, role)`` lookup key for one more shared team.

    Each member's largest team was excluded, and only the smaller of those two can be shared. It is
    shared if the other member of the pair also belongs to it.
    """
    left_members = pruned_memberships.filter(F.col("role") == left_role).selectExpr(
        "team", "value", "member AS a", "largest AS largest_a"
    )
    right_members = pruned_memberships.filter(F.col("role") == right_role).selectExpr(
        "team", "member AS b", "largest AS largest_b"
    )
    return (
        join_one_to_many(left_members, right_members, "team")
        .filter("a <> b")
        .groupBy(
            "a",
            "b",
            F.expr("least(largest_a, largest_b).team AS team"),
            F.when(F.expr("largest_a < largest_b"), right_role)
            .otherwise(left_role)
            .alias("role"),
        )
        .agg(
            F.expr("count(*) AS n_teams"),
            F.expr("count(value) AS n_values"),
            F.expr("sum(value) AS total"),
        )
        .withColumn(
            "member",
            F.when(F.col("role") == right_role, F.col("b")).otherwise(F.col("a")),
        )
    )


def find_repeat_collaborators(
    memberships: DataFrame, left_role: str, right_role: str
) -> DataFrame:
    """Find pairs of distinct members who share at least two teams in two different roles.

    ``memberships`` has distinct rows ``(member, role, team, value)``, with one ``value`` per team.
    Returns ``(a, b, n_teams, mean_value)``.

    If two members share two teams, at least one is neither member's largest. Each member's largest
    team is therefore excluded from the self-join and looked up afterwards for the resulting pairs.
    This prunes members with only one team and avoids self-joining the largest team overall.
    """
    sized_memberships = materialize(
        with_group_totals(memberships, ["team"], "member", F.expr("count(*) AS size"))
    )
    largest_team = F.expr("max(struct(size, team)) AS largest")
    pruned_memberships = materialize(
        with_group_totals(
            sized_memberships, ["member", "role"], "team", largest_team
        ).filter("team <> largest.team")
    )
    pairs = _aggregate_member_pairs(pruned_memberships, left_role, right_role)
    return (
        skew_join(pairs, sized_memberships, ["team", "member", "role"], "left")
        .selectExpr(
            "a",
            "b",
            "n_teams + nvl2(size, 1, 0) AS n_teams",
            "try_divide(nvl(total, 0) + nvl(value, 0), n_values + nvl2(value, 1, 0)) AS mean_value",
        )
        .filter("n_teams >= 2")
    )
