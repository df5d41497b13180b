"""Test the co-author graph algorithms against brute-force implementations."""

import random
from collections import defaultdict
from itertools import permutations

import numpy
import pytest

from shelfhouse.operators import teams
from shelfhouse.operators.components import SINGLE_TASK_MAX_EDGES, connected_components
from shelfhouse.queries.authors import coauthor_influence
from tests.builders import names_of, read_rows
from tests.compare import assert_same_rows


def solve_exact_influence(rosters) -> dict:
    """Return each member's degree and PageRank influence by solving the linear system directly."""
    member_index = {member: n for n, member in enumerate(sorted(set().union(*rosters)))}
    adjacency = numpy.zeros((len(member_index), len(member_index)))
    for roster in rosters:
        for src, dst in permutations(roster, 2):
            adjacency[member_index[src], member_index[dst]] = 1
    degrees = adjacency.sum(axis=0)
    coefficients = numpy.eye(len(member_index)) - 0.85 * adjacency / numpy.maximum(
        degrees, 1
    )
    ranks = numpy.linalg.solve(coefficients, numpy.full(len(member_index), 0.15))
    return {
        member: (degrees[n], pytest.approx(ranks[n], rel=0.001))
        for member, n in member_index.items()
    }


def make_members_df(spark, rosters):
    rows = [(team, member) for team, roster in enumerate(rosters) for member in roster]
    return spark.createDataFrame(rows, "team long, member long")


@pytest.mark.parametrize(
    "remainder_edges", [SINGLE_TASK_MAX_EDGES, 0], ids=["shortcut", "to_the_end"]
)
def test_connected_components_of_chain_star_and_ring(spark, remainder_edges):
    chain = random.Random(1).sample(range(-200, 200), 400)
    star = list(range(1000, 1200))
    ring = [2000, 2001, 2002]
    edges = [*zip(chain, chain[1:]), *((star[7], leaf) for leaf in star), (3000, 3000)]
    edges += list(permutations(ring, 2))
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in connected_components(edges_df, remainder_edges).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        star,
        ring,
        [3000],
    ]


def test_blocked_join_emits_each_teammate_pair_once(spark):
    rosters = [range(40), range(38, 42), [99]]
    members = teams.with_team_size(make_members_df(spark, rosters))
    pairs = teams.with_partners(members, members, block=6).select(
        "team", "member", "partner"
    )
    expected = [
        (n, *pair)
        for n, roster in enumerate(rosters)
        for pair in permutations(roster, 2)
    ]
    assert_same_rows(pairs, expected)


def test_influence_with_large_overlapping_teams(spark):
    rosters = [
        range(30),
        range(20, 45),
        range(20, 45),
        [0, 1, 50],
        [50, 51],
        [44, 52],
        [60],
    ]
    actual = teams.influence(make_members_df(spark, rosters), large_team=10).collect()
    assert {
        member: tuple(metrics) for member, *metrics in actual
    } == solve_exact_influence(rosters)


def test_coauthor_influence_matches_exact_solution(spark, data_dir):
    authors_by_book = defaultdict(set)
    for record in read_rows(data_dir):
        if record["book_id"] is not None:
            authors_by_book[record["book_id"]] |= names_of(record)
    actual = coauthor_influence(spark, data_dir).collect()
    assert {name: tuple(metrics) for name, *metrics in actual} == solve_exact_influence(
        authors_by_book.values()
    )
