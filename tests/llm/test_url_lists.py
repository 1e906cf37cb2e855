"""Test that captures are matched against the blocklist and allowlist rules active at fetch time."""

import random

from pyspark.sql import functions as F

from reelsync.llm.url_lists import (
    extract_host,
    build_validity_intervals,
    with_list_verdict,
)
from reelsync.session import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import at, to_records


def _create_entries_df(spark, rows):
    ddl = "list_name string, verdict string, pattern string, action string, dated timestamp"
    return with_conflicting_columns(
        create_literal_df(
            spark, [(*row[:4], row[4] and at(row[4])) for row in rows], ddl
        )
    )


def _create_captures_df(spark, rows):
    rows = [(i, url, minute and at(minute)) for i, (url, minute) in enumerate(rows)]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "no int, url string, fetched_at timestamp")
    )


def test_hosts_are_normalised(spark):
    expected_hosts = {
        " HTTPS://u:p@Www.A.example.:8080/x@y?z": "www.a.example",
        "a.example/path": "a.example",
        "//a.example?q=b@c": "a.example",
        "http://a.example\\@b.example/": "a.example",
        "http://[::1]:80/": "[::1]",
        "http:///path": None,
        "not a url": None,
        "": None,
        None: None,
    }
    urls_df = create_literal_df(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls_df.select("url", extract_host(F.col("url"))).collect())
        == expected_hosts
    )


def test_builds_validity_intervals_from_entries(spark):
    events = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 3),
        ("remove", 5),
        ("remove", 6),
    ]
    events += [("add", 7), ("remove", 7), ("add", 9), ("add", None), ("drop", 10)]
    rows = [("l", "block", "HTTP://A.example/x/", *event) for event in events]
    rows += [
        (None, "block", "b.example", "add", 1),
        ("l", "maybe", "b.example", "add", 1),
        ("l", "block", "", "add", 1),
    ]
    actual = to_records(
        build_validity_intervals(_create_entries_df(spark, rows)).orderBy("valid_from")
    )
    assert [tuple(row.values()) for row in actual] == [
        ("a.example/x", "l", "block", at(2), at(5)),
        ("a.example/x", "l", "block", at(9), None),
    ]


def test_verdicts_match_replay_of_list_history(spark, as_on_a_cluster):
    rng = random.Random(5)
    hosts = ["a.example", "w.a.example", "xa.example", "1.2.3.4"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r/s"]
    patterns = [
        "example",
        "a.example",
        "w.a.example",
        "a.example/p",
        "a.example/p/q",
        "1.2.3.4",
        "3.4",
    ]
    choices = (
        ["ads", "spam"],
        ["block", "allow"],
        patterns,
        ["add", "remove", "remove"],
        range(1, 30),
    )
    entries = [tuple(map(rng.choice, choices)) for _ in range(200)]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(1, 31)) for _ in range(600)
    ]

    def matches_pattern(pattern, host, path):
        is_subdomain = host.endswith(f".{pattern}") and not host[-1].isdigit()
        return is_subdomain or f"{host}{path}/".startswith(f"{pattern}/")

    def compute_expected_verdict(host, path, minute):
        history = sorted(
            (dated, action, rule) for *rule, action, dated in entries if dated <= minute
        )
        latest_actions = {tuple(rule): action for _, action, rule in history}
        active_rules = sorted(
            (-len(pattern), verdict == "allow", name, pattern)
            for (name, verdict, pattern), action in latest_actions.items()
            if action == "add" and matches_pattern(pattern, host, path)
        )
        return (
            (len(active_rules), not active_rules[0][1], *active_rules[0][2:])
            if active_rules
            else (0, False, None, None)
        )

    urls = [(f"https://{host}{path}?x=/p#y", minute) for host, path, minute in captures]
    verdicts_df = with_list_verdict(
        _create_captures_df(spark, urls), _create_entries_df(spark, entries)
    ).orderBy("no")
    actual = verdicts_df.select("n_rules", "blocked", "list_name", "pattern").collect()
    assert list(map(tuple, actual)) == [
        compute_expected_verdict(*capture) for capture in captures
    ]


def test_edge_case_captures_are_preserved(spark):
    long_url = "http://a.example/p" + "/deep" * 100_000
    rows = [
        (None, 5),
        ("", 5),
        ("http://a.example/p", None),
        (long_url, 5),
        ("a.example/p", 1),
        ("a." * 9999, 5),
    ]
    captures_df = _create_captures_df(spark, rows)
    entries_df = _create_entries_df(spark, [("l", "block", "a.example/p", "add", 1)])
    verdicts_df = with_list_verdict(captures_df.union(captures_df), entries_df)
    actual = sorted(
        (row.no, row.blocked, row["dotted.name"]) for row in verdicts_df.collect()
    )
    assert actual == sorted([(i, i in (3, 4), "extra") for i in range(6)] * 2)


def test_empty_tables_block_nothing(spark):
    captures_df = _create_captures_df(spark, [("a.example", 1)])
    entries_df = _create_entries_df(spark, [("l", "block", "a.example", "add", 1)])
    assert (
        with_list_verdict(captures_df, _create_entries_df(spark, [])).first().blocked
        is False
    )
    assert with_list_verdict(_create_captures_df(spark, []), entries_df).count() == 0
