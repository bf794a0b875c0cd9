import random

from copydesk.llm.url_lists import evaluate_captures, build_validity_intervals
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import get_query_plan, with_clashing_columns

# Time columns accept any orderable type, so these tests use integers.
ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at int, expires_at int"
)
CAPTURE_SCHEMA = "url string, fetched_at int"


def test_builds_validity_intervals_from_dated_entries(spark):
    entries = [
        *[("ads", "Example.com.", "block", 1, None)] * 2,
        ("ads", "https://example.com/", "remove", 4, None),
        ("ads", "example.com", "allow", 6, 9),
        ("ads", "example.com", "block", 6, 8),
        ("ads", "example.com", "block", 6, 7),
        ("ads", "example.com", "allow", 10, None),
        (None, "example.com/A//b/", "block", 2, 20),
        ("ads", "expired.example", "block", 5, 5),
        *[
            ("ads", None, "block", 1, None),
            ("ads", "x.example", None, 1, None),
            ("ads", "x.example", "block", None, 3),
        ],
    ]
    assert_rows(
        build_validity_intervals(create_small_dataframe(spark, entries, ENTRY_SCHEMA)),
        [
            ("ads", "example.com", "block", 1, 4),
            ("ads", "example.com", "block", 6, 8),
            ("ads", "example.com", "allow", 10, None),
            (None, "example.com/a/b", "block", 2, 20),
        ],
    )


def test_patterns_match_whole_host_labels_and_path_segments_after_normalization(
    spark, capsys
):
    patterns = ["bad.example", "good.example/ads", "192.0.2.1", "2.7", "[2001:db8::1]"]
    expected_verdicts = {
        "HTTPS://user:word@WWW.Bad.Example.:8080/x?y#z": "block",
        "bad.example": "block",
        " http://good.example@bad.example ": "block",
        "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000: "block",
        "http://good.example/%41ds/1": "block",
        "http://good.example/ads?100%": "block",
        "http://good.example/%41ds/100%": "block",
        "http://good.example/./news/../ads/1": "block",
        "http://good.example/../%2E%2e/ads": "block",
        "http://good.example" + "/a/.." * 20_000 + "/ads": "block",
        "http://bad.example\\@good.example/": "block",
        "http://bad.exa\tmple/\r\n": "block",
        "http://www\u3002bad\uff0eexample/": "block",
        "http://192.0.2.1/": "block",
        "http://[2001:db8::1]:80/": "block",
        "http://notbad.example/": "unlisted",
        "http://bad.example.org/": "unlisted",
        "http://bad.example@good.example/": "unlisted",
        "http://good.example/adsense": "unlisted",
        "http://good.example/ads/../news": "unlisted",
        "http://good.example/?next=http://bad.example/ads": "unlisted",
        "http://192.0.2.7/": "unlisted",
        "http:///ads": "unknown",
        "not a url": "unknown",
        "": "unknown",
        None: "unknown",
    }
    captures = create_small_dataframe(
        spark,
        [*[(url, 5) for url in expected_verdicts] * 2, ("bad.example", None)],
        CAPTURE_SCHEMA,
    )
    entries = create_small_dataframe(
        spark,
        [("list", pattern, "block", 0, None) for pattern in patterns],
        ENTRY_SCHEMA,
    )
    result = evaluate_captures(
        with_clashing_columns(captures), with_clashing_columns(entries)
    )
    assert_rows(
        result.select("url", "verdict"),
        [*list(expected_verdicts.items()) * 2, ("bad.example", "unknown")],
    )
    assert set(collect_sorted_rows(result, "capture", "key_hash")) == {
        ("capture", "key_hash")
    }
    assert not any(
        name in get_query_plan(result, capsys)
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_matches_ipv4_address_in_any_notation(spark):
    equivalent_hosts = [
        "192.0.2.1",
        "3221225985",
        "0xC0000201",
        "030000001001",
        "0300.0x.2.01",
        "192.513",
        "0xc0.00.513.",
    ]
    equivalent_hosts.append("0x" + "0" * 10_000 + "c0000201")
    # Hosts with an out-of-range component would wrongly match if truncated to 32 bits.
    other_hosts = [
        "192.0.2.2",
        "7516193281",
        "448.0.2.1",
        "192.0.1.257",
        "192.0.2.1.0",
        "192.0.2.09",
        "9" * 30,
        "0x1g",
        "0",
    ]
    captures = create_small_dataframe(
        spark,
        [(f"http://{host}/page", 5) for host in equivalent_hosts + other_hosts],
        CAPTURE_SCHEMA,
    )
    result = evaluate_captures(
        captures,
        create_small_dataframe(
            spark, [("list", "0xc0.0.2.1", "block", 0, None)], ENTRY_SCHEMA
        ),
    )
    expected = [
        (f"http://{host}/page", "192.0.2.1" if host in equivalent_hosts else None)
        for host in equivalent_hosts + other_hosts
    ]
    assert_rows(result.select("url", "pattern"), expected)


def test_verdicts_match_list_replay_when_skewed_host_spans_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 12,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(6)
    patterns = ["hot.example", "hot.example/a", "www.hot.example", "www.hot.example/a"]
    entries = [
        (
            list_name,
            pattern,
            rng.choice(["block", "allow", "remove"]),
            effective_at,
            rng.choice([None, effective_at + 7]),
        )
        for list_name in ("one", "two")
        for pattern in patterns
        for effective_at in rng.sample(range(10, 300), 6)
    ]
    captures = [
        (f"{pattern}/page", fetched_at)
        for pattern in patterns
        for fetched_at in range(300)
    ]

    def replay_entries(url, fetched_at):
        for pattern in [
            pattern for pattern in reversed(patterns) if f"{pattern}/" in url
        ]:
            latest = {
                e[0]: e
                for e in sorted(entries, key=lambda e: e[3])
                if e[1] == pattern and e[3] <= fetched_at
            }
            active = [
                (e[2], e[0], pattern, e[3])
                for e in latest.values()
                if e[2] != "remove" and fetched_at < (e[4] or 999)
            ]
            if active:
                return max(active)
        return "unlisted", None, None, None

    result = evaluate_captures(
        create_small_dataframe(spark, captures, CAPTURE_SCHEMA),
        create_small_dataframe(spark, entries, ENTRY_SCHEMA),
    )
    assert_rows(
        result.drop("valid_to"),
        [(*capture, *replay_entries(*capture)) for capture in captures],
    )


def test_empty_tables(spark):
    captures = create_small_dataframe(spark, [("a.example", 1)], CAPTURE_SCHEMA)
    entries = create_small_dataframe(spark, [], ENTRY_SCHEMA)
    assert collect_sorted_rows(evaluate_captures(captures, entries), "verdict") == [
        ("unlisted",)
    ]
    assert evaluate_captures(
        captures.limit(0),
        create_small_dataframe(spark, [("l", "a", "block", 0, 1)], ENTRY_SCHEMA),
    ).isEmpty()
