"""Graph operators on team memberships, where members of the same team are partners.

The input is one row per ``team`` and ``member``. Member lists are never collected, and the work
for a very large team is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfhouse.operators.joins import SaltCounts, join_aggregates, get_salt_counts
from shelfhouse.operators.ranking import ascending, descending, first_per_group
from shelfhouse.sources.scratch import materialize, release

LARGE_TEAM_THRESHOLD = 500

_ITERATIONS_PER_CHECK = 6
_MAX_ITERATIONS = 600


def with_team_size(members: DataFrame) -> DataFrame:
    """Add ``team_size``, the number of members of each row's team."""
    sizes = members.groupBy("team").agg(count("*").alias("team_size"))
    return join_aggregates(members, sizes, "team")


def with_partners(
    sources: DataFrame, members: DataFrame, block: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Pair each row of ``sources`` with every other member of its team, added as ``partner``.

    Both inputs must have ``team_size``. Each team is hashed into blocks of about ``block`` members,
    and each pair of blocks is a separate join key that yields about ``block**2`` rows.
    """
    num_blocks = ceil(col("team_size") / block)
    block_id = pmod(xxhash64("member"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    left = sources.select("*", block_id.alias("_row"), all_block_ids.alias("_column"))
    right = members.select(
        "team",
        col("member").alias("partner"),
        all_block_ids.alias("_row"),
        block_id.alias("_column"),
    )
    # The join output is far larger than its input, so AQE must not coalesce it by input size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["team", "_row", "_column"]
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop("_row", "_column").filter(col("member") != col("partner"))


def influence(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    large_team: int = LARGE_TEAM_THRESHOLD,
) -> DataFrame:
    """Return each ``member`` with their ``partner_count`` and ``influence`` (PageRank).

    Influence solves x = (1 - damping) + damping * sum(partner's x / partner's partner_count), and
    every value has a guaranteed relative error of at most ``tolerance``. The graph is undirected,
    so Chebyshev acceleration applies (Golub and Varga, 1961) and cuts the iterations to a third.

    A member's largest team, if it has more than ``large_team`` members, is their ``home`` team. It
    is not expanded into edges: its members' contributions are summed once and joined back to them.
    """
    members = materialize(with_team_size(members))
    large_team_members = members.filter(col("team_size") > large_team)
    if large_team_members.isEmpty():
        large_team_members = None
    edges = _build_edges(members, large_team_members)
    salt_counts = get_salt_counts(edges, "partner")
    nodes = edges.filter(col("member") == col("partner")).drop("partner")

    initial_rank = when(col("partner_count") > 0, 1.0).otherwise(1 - damping)
    state = nodes.withColumns({"value": initial_rank, "earlier": initial_rank})
    acceleration, checkpoint = 1.0, None
    for iteration in range(1, _MAX_ITERATIONS):
        # The rounded factor soon becomes constant, so later iterations reuse the generated code.
        state = _run_pagerank_iteration(
            state,
            edges,
            salt_counts,
            large_team_members,
            damping,
            round(acceleration, 2),
        )
        acceleration = 1 / (
            1 - damping**2 * (0.5 if iteration == 1 else acceleration / 4)
        )
        should_check = iteration % _ITERATIONS_PER_CHECK == 0
        # With home teams each iteration reads the state twice, doubling an unmaterialized plan.
        if should_check or large_team_members is not None:
            state = materialize(state)
            if checkpoint is not None:
                release(checkpoint)
            checkpoint = state
        if should_check and _error_bound(state, damping) <= tolerance:
            return state.select("member", "partner_count", "influence")
    raise ArithmeticError(
        f"influence did not come within {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _build_edges(members: DataFrame, large_team_members: DataFrame | None) -> DataFrame:
    """Build edges to partners outside each member's home team, plus self-loops with node attributes."""
    sources = members.withColumns({"home": lit(None).cast("long"), "home_size": lit(1)})
    if large_team_members is not None:
        home_teams = first_per_group(
            large_team_members, ["member"], descending("team_size") + ascending("team")
        )
        home_teams = home_teams.withColumnsRenamed(
            {"team": "home", "team_size": "home_size"}
        )
        sources = join_aggregates(members, home_teams, "member", "left").fillna(
            1, "home_size"
        )

    external_pairs = with_partners(
        sources.filter(~col("team").eqNullSafe(col("home"))), members
    )
    if large_team_members is not None:
        home_partners = large_team_members.select(
            col("team").alias("home"), col("member").alias("partner")
        )
        without_home = external_pairs.filter(col("home").isNull())
        with_home = external_pairs.dropna(subset="home").join(
            home_partners, home_partners.columns, "left_anti"
        )
        external_pairs = without_home.unionByName(with_home)
    pairs = external_pairs.select("member", "partner").distinct()

    partner_count = count("partner") + F.max("home_size") - 1
    self_loops = (
        pairs.unionByName(
            sources.select("member", "home", "home_size"), allowMissingColumns=True
        )
        .groupBy("member")
        .agg(partner_count.alias("partner_count"), F.max("home").alias("home"))
        .withColumn("partner", col("member"))
    )
    return materialize(self_loops.unionByName(pairs, allowMissingColumns=True))


def _run_pagerank_iteration(
    state: DataFrame,
    edges: DataFrame,
    salt_counts: SaltCounts,
    large_team_members: DataFrame | None,
    damping: float,
    acceleration: float,
) -> DataFrame:
    """Run one iteration: ``influence`` is the standard update and ``value`` the accelerated one."""
    contribution = "try_divide(value, partner_count)"
    contributions = state.selectExpr(
        "member AS partner", f"{contribution} AS share", "value", "earlier"
    )
    node_attributes = (
        expr(f"max({name}) FILTER (WHERE member = partner) AS {name}")
        for name in ("partner_count", "home", "value", "earlier")
    )
    aggregated = (
        join_aggregates(edges, contributions, "partner", salts=salt_counts)
        .groupBy("member")
        .agg(expr("sum(if(member = partner, 0, share)) AS inflow"), *node_attributes)
    )
    inflow = "inflow"
    if large_team_members is not None:
        team_contributions = large_team_members.join(
            contributions.withColumnRenamed("partner", "member"), "member"
        )
        team_totals = (
            team_contributions.groupBy("team").agg(F.sum("share")).toDF("home", "pool")
        )
        aggregated = join_aggregates(aggregated, team_totals, "home", "left")
        inflow = f"(inflow + coalesce(pool - {contribution}, 0))"
    new_rank = f"(1 - {damping} + {damping} * {inflow})"
    return aggregated.selectExpr(
        "member",
        "partner_count",
        f"{new_rank} AS influence",
        f"earlier + {acceleration} * ({new_rank} - earlier) AS value",
        "value AS earlier",
    )


def _error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every ``influence`` value.

    The error solves the same linear system with the residual as its constant term, so a maximum
    residual of r bounds the relative error by r / (1 - damping). The degree vector (partner counts)
    is invariant under the transition matrix, so the degree-normalized residual likewise bounds the
    degree-normalized error. The second bound is tighter when there are high-degree nodes.
    """
    residual = F.abs(col("influence") - col("earlier"))
    degree = greatest("partner_count", lit(1))
    degree_bound = F.max(residual / degree) * F.max(degree / F.abs("influence"))
    bound = (state.agg(least(F.max(residual), degree_bound)).first()[0] or 0.0) / (
        1 - damping
    )
    return bound / (1 - bound) if bound < 1 else float("inf")
