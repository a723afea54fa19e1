"""Tests for URL list filtering. All hosts, users and lists are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cohortwise import limits
from cohortwise.llm import jobs, jobs_sql
from cohortwise.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals
from tests.llm.corpus import to_multiset, table
from tests.support import assert_same_rows, run_sql, write_tables

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(number: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(number)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("x", "A.test", "block", day(1), None),
        ("x", "a.test", "block", day(1), None),
        ("x", "a.test/", "remove", day(5), None),
        ("x", "a.test", "allow", day(7), None),
        ("x", "a.test", "block", day(7), day(9)),
        (None, "https://a.test/Docs/", "allow", day(2), None),
        ("x", "b.test", "block", day(3), day(2)),
        ("x", None, "block", day(1), None),
        ("x", "", "block", day(1), None),
        ("x", "a.test", None, day(2), None),
        ("x", "a.test", "other", day(2), None),
        ("x", "a.test", "block", None, None),
    ]
    expected = [
        ("x", "a.test", "block", day(1), day(5)),
        ("x", "a.test", "block", day(7), day(9)),
        (None, "a.test/Docs", "allow", day(2), None),
    ]
    assert to_multiset(
        build_validity_intervals(table(spark, entries, ENTRIES_SCHEMA)).collect()
    ) == to_multiset(expected)


def test_patterns_match_by_host_path_and_validity_interval(spark):
    entries = [
        ("x", "bad.test", "block", day(1), day(5)),
        ("y", "bad.test/ok", "allow", day(0), None),
    ]
    expected = [
        ("http://bad.test", day(0), False),
        ("http://bad.test", day(1), True),
        ("http://bad.test", day(1), True),
        ("http://bad.test", day(5), False),
        (" HTTPS://someone@WWW.Bad.Test.:8080/a?b#c", day(2), True),
        ("bad.test/okay", day(2), True),
        ("//m.bad.test/ok/deeper", day(2), False),
        ("http://" + "a." * 5_000 + "bad.test" + "/b" * 50_000, day(2), True),
        ("http://notbad.test/bad.test?next=//bad.test", day(2), False),
        ("http://bad.test@good.test/", day(2), False),
        ("http://[::1]/", day(2), False),
        ("http://bad.test", None, False),
        ("", day(2), False),
        (None, day(2), False),
    ]
    result_df = filter_captures(
        table(spark, [row[:2] for row in expected], CAPTURES_SCHEMA),
        table(spark, entries, ENTRIES_SCHEMA),
    )
    assert to_multiset(
        result_df.select("url", "fetched_at", "blocked").collect()
    ) == to_multiset(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan.replace(
        "BroadcastExchange", ""
    )


@pytest.mark.parametrize("large", [False, True])
def test_filter_results_match_point_in_time_replay(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)

    def random_url() -> str:
        return rng.choice(["a.test"] * 3 + ["w.a.test", "b.test", "test"]) + rng.choice(
            ["", "", "/p", "/p/q", "/r"]
        )

    entries = [
        (
            rng.choice("xy"),
            random_url(),
            rng.choice(ACTIONS),
            day(rng.randrange(60)),
            day(rng.randrange(90)),
        )
        for _ in range(200)
    ]
    captures = [(random_url(), day(rng.randrange(-3, 95))) for _ in range(500)]
    expected = []
    for url, ts in captures:
        host, _, path = url.partition("/")
        history = sorted(
            (e for e in entries if e[3] <= ts),
            key=lambda e: (e[3], ACTIONS.index(e[2]), e[4]),
        )
        active = []
        for name, pattern, action, _, expiry in {
            entry[:2]: entry for entry in history
        }.values():
            domain, _, prefix = pattern.partition("/")
            if (
                action != "remove"
                and ts < expiry
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                active.append(
                    (
                        domain.count("."),
                        pattern.count("/"),
                        action == "block",
                        name,
                        pattern,
                    )
                )
        expected.append(
            (url, ts, len(active), *max(active, default=(0, 0, False, None, None))[2:])
        )
    result_df = filter_captures(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
    )
    actual = result_df.select(
        "url", "fetched_at", "active_entries", "blocked", "list_name", "pattern"
    )
    assert to_multiset(actual.collect()) == to_multiset(expected)


def test_job_matches_reference_sql(spark, tmp_path):
    rng = random.Random(2)
    urls = [
        None,
        "",
        "test",
        "A.test.",
        "https://someone@w.a.test:80//p/?q",
        "a.test/p/q#r",
        "//b.test/pq",
        "a.test/p",
    ]
    times = [None, *map(day, range(12))]
    entries = [
        tuple(map(rng.choice, (["x", "y", None], urls, [*ACTIONS, None], times, times)))
        for _ in range(150)
    ]
    captures = [(url, ts) for url in urls for ts in times] * 2
    tables = {
        "captures": table(spark, captures, CAPTURES_SCHEMA),
        "url_entries": table(spark, entries, ENTRIES_SCHEMA),
    }
    data_dir = write_tables(
        tmp_path, **{name: df.toArrow() for name, df in tables.items()}
    )
    assert_same_rows(
        jobs.listed_captures(spark, data_dir).toArrow(),
        run_sql(jobs_sql.LISTED_CAPTURES, data_dir),
    )


def test_handles_empty_tables_and_column_name_collisions(spark):
    schema = f"{CAPTURES_SCHEMA}, Blocked string, row int, verdict int, entry int, _slice int"
    captures_df = table(spark, [("a.test", day(1), "replaced", 1, 2, 3, 4)], schema)
    actual = filter_captures(captures_df, table(spark, [], ENTRIES_SCHEMA)).collect()
    assert actual == [
        ("a.test", day(1), False, 1, 2, 3, 4, 0, None, None, None, None, None)
    ]
    assert filter_captures(
        captures_df.limit(0),
        table(spark, [("x", "a.test", "block", day(0), None)], ENTRIES_SCHEMA),
    ).isEmpty()


def test_null_urls_do_not_skew_partitions_with_large_lists(spark):
    session = spark.newSession()
    settings = {
        limits.BROADCAST_BYTES.setting: 0,
        limits.GROUP_ROWS.setting: 1_000,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    columns = [
        "if(id % 10 = 0, 'a.test/' || id, NULL) AS url",
        "TIMESTAMP_NTZ '2025-02-01' AS fetched_at",
    ]
    entries_df = table(
        session, [("x", "a.test", "block", day(0), None)], ENTRIES_SCHEMA
    )
    result_df = filter_captures(
        session.range(0, 4_000, 1, 8).selectExpr(*columns), entries_df
    )
    partition_ids, blocked = zip(
        *result_df.selectExpr("spark_partition_id()", "blocked").collect()
    )
    assert (len(blocked), sum(blocked)) == (4_000, 400) and max(
        Counter(partition_ids).values()
    ) <= 500
