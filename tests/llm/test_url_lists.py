"""Test the temporal URL-list join against a replay of the change log for each capture."""

import random
import re
from datetime import UTC, datetime, timedelta

import pytest

from shelfhouse.llm.url_lists import evaluate_captures, build_validity_intervals
from shelfhouse.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import table

ENTRIES_SCHEMA = "pattern string, category string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def make_entries_df(spark, rows):
    return table(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def replayed(change_log, host, path, fetched_at):
    """Evaluate a capture using the latest entry per matching (pattern, category) at fetch time."""
    latest = {}
    for pattern, category, action, start, expiry in change_log:
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}")
        is_match &= f"{path}/".startswith(prefix and f"{prefix}/")
        entry = (
            start,
            ("remove", "allow", "block").index(action),
            expiry or float("inf"),
        )
        if is_match and start <= fetched_at:
            latest[pattern, category] = max(
                entry, latest.get((pattern, category), entry)
            )
    active = [
        (
            -pattern.split("/")[0].count("."),
            -pattern.count("/"),
            -priority,
            category,
            pattern,
        )
        for (pattern, category), (_, priority, expiry) in latest.items()
        if priority and fetched_at < expiry
    ]
    _, _, priority, category, pattern = min(active, default=(0, 0, 0, None, None))
    return priority == -2, pattern, category


def test_builds_validity_intervals_from_entries(spark):
    change_log = [
        ("A.example", "spam", "block", 1, None),
        ("https://*.a.example./", "spam", " Remove", 5, None),
        ("a.example", "spam", "block", 7, 9),
        ("a.example", "spam", "block", 7, 9),
        ("a.example", "spam", "allow", 7, None),
        ("a.example", None, "block", None, None),
        ("b.example//x/", "spam", "allow", 3, None),
        ("c.example", "spam", "block", 3, 2),
        ("d.example", "spam", "unknown", 3, None),
        ("d.example", "spam", None, 3, None),
        (None, "spam", "block", 3, None),
    ]
    expected = [
        ("a.example", "spam", "block", 1, 5),
        ("a.example", "spam", "block", 7, 9),
        ("a.example", None, "block", None, None),
        ("b.example/x", "spam", "allow", 3, None),
    ]
    assert_same_rows(
        build_validity_intervals(make_entries_df(spark, change_log)),
        make_entries_df(spark, expected),
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_temporal_join_matches_log_replay_with_skewed_host(
    spark, request, written_plans, is_large
):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(4)
    hosts = ["hot.example"] * 4 + [
        "www.hot.example",
        "a.b.test",
        "b.test",
        "ab.test",
        "c.test",
    ]
    paths = ["", "", "", "x", "x/y", "xy"]

    def sample_day_offset():
        return rng.choice([rng.randrange(1, 400), 50 + rng.randrange(100) / 1024])

    change_log = []
    for _ in range(300):
        pattern = f"{rng.choice(hosts)}/{rng.choice(paths)}".rstrip("/")
        start = sample_day_offset()
        action = rng.choice(["block", "allow", "remove"])
        expiry = rng.choice([None, start + 3])
        change_log.append(
            (pattern, rng.choice(["spam", "legal"]), action, start, expiry)
        )
    captures = [
        (rng.choice(hosts), rng.choice(paths), sample_day_offset()) for _ in range(1500)
    ]
    rows = [
        (f"https://{host}/{path}", day(fetched_at), n)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]

    result_df = evaluate_captures(
        table(spark, rows, f"{CAPTURES_SCHEMA}, n int"),
        make_entries_df(spark, change_log),
    )
    result_df = materialize(
        result_df.select("n", "blocked", "listed_pattern", "listed_category")
    )
    assert_same_rows(
        result_df,
        [(n, *replayed(change_log, *capture)) for n, capture in enumerate(captures)],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_handles_edge_case_captures(spark):
    patterns = ["bad.example", "0.2.1", "192.0.2.7", "[2001:db8::1]", "ok.example/a b"]
    expected = {
        " HTTP://user:pw@WWW.Bad.Example.:8080/x?y#z": True,
        "bad.example": True,
        "//bad.example?q": True,
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000: True,
        "http://192.0.2.7/": True,
        "http://[2001:DB8::1]:80/": True,
        "http://ok.example//a%20b/c": True,
        "http://ok.example/%zz": False,
        "http://192.0.2.1/": False,
        "http://notbad.example/": False,
        "http://bad.example@ok.example/?u=bad.example": False,
        "": False,
        None: False,
    }
    rows = [(url, day(2), "old", "kept") for url in expected] * 2
    rows.append(("bad.example", None, None, None))
    captures_df = table(
        spark, rows, f"{CAPTURES_SCHEMA}, blocked string, pattern string"
    )
    entries_df = make_entries_df(
        spark, [(pattern, None, "block", 2, 3) for pattern in patterns]
    )
    result_df = evaluate_captures(captures_df, entries_df).select(
        "url", "blocked", "pattern"
    )
    expected_rows = [(url, blocked, "kept") for url, blocked in expected.items()] * 2
    assert_same_rows(result_df, [*expected_rows, ("bad.example", False, None)])


def test_handles_empty_tables(spark):
    entries_df = make_entries_df(spark, [("a.example", None, "block", 1, None)])
    assert (
        evaluate_captures(table(spark, [], CAPTURES_SCHEMA), entries_df).collect() == []
    )
    captures_df = table(spark, [("a.example", day(1))], CAPTURES_SCHEMA)
    unmatched_df = evaluate_captures(captures_df, make_entries_df(spark, []))
    assert unmatched_df.first()[2:] == (False, None, None, None)
