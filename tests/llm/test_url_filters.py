import random
from datetime import datetime, timedelta, timezone

from mapwright.llm.url_filters import classify_captures, build_validity_intervals
from tests.llm.corpus import make_df
from tests.support.tables import assert_rows_equal

ENTRY_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "url string, fetched_at timestamp"


def hour(number):
    if number is not None:
        return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=number)


def make_entries_df(spark, rows):
    return make_df(
        spark, [(*row[:3], *map(hour, row[3:])) for row in rows], ENTRY_SCHEMA
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("abuse", "Bad.Example", "block", 0),
        ("abuse", "bad.example", "block", 0),
        ("abuse", "http://bad.example/", "remove", 5),
        ("abuse", "*.bad.example", "BLOCK", 500, 600),
        ("abuse", "bad.example", "allow", 900, 9000),
        ("abuse", "bad.example", "allow", 1000),
        ("abuse", "bad.example", "block", 1000),
        (None, "bad.example/a/b/", "allow", 3),
        ("abuse", "expired.example", "block", 7, 7),
        ("abuse", None, "block", 1),
        ("abuse", "not a host", "block", 1),
        ("abuse", "bad.example", "frown", 1),
        ("abuse", "bad.example", None, 1),
        ("abuse", "bad.example", "block", None),
    ]
    expected = [
        ("abuse", "bad.example", "block", hour(0), hour(5)),
        ("abuse", "bad.example", "block", hour(500), hour(600)),
        ("abuse", "bad.example", "allow", hour(900), hour(1000)),
        ("abuse", "bad.example", "block", hour(1000), None),
        ("", "bad.example/a/b", "allow", hour(3), None),
    ]
    assert_rows_equal(
        build_validity_intervals(make_entries_df(spark, entries)), expected
    )


def test_urls_are_matched_by_host_label_and_path_segment(spark):
    patterns = {
        "bad.example": "block",
        "ok.bad.example": "allow",
        "mixed.example/a b/c": "block",
    }
    patterns |= {"192.0.2.7": "block", "2.8": "block", "[2001:db8::1]": "block"}
    # The usernames and passwords in these URLs are dummy test values.
    verdicts = {
        "https://bad.example": "block",
        "  HTTP://user:name@WWW.Bad.Example.:8080/x?y#z ": "block",
        "bad.example/no-scheme": "block",
        "https://bad.example\\@good.example/": "block",
        "https://" + "deep." * 3000 + "bad.example/" + "long/" * 3000: "block",
        "https://www.ok.bad.example/": "allow",
        "https://notbad.example/": "unlisted",
        "https://bad.example.org/": "unlisted",
        "https://bad.example@good.example/?next=//bad.example": "unlisted",
        "https://mixed.example/a%20b//./x/../c/d.html": "block",
        "https://mixed.example/a%20b/cd/%zz": "unlisted",
        "http://192.0.2.7/": "block",
        "http://192.0.2.8/": "unlisted",
        "http://[2001:DB8::1]:80/": "block",
        "https:///nowhere": "unchecked",
        "mailto:someone@bad.example": "unchecked",
        "": "unchecked",
        None: "unchecked",
    }
    entries_df = make_entries_df(
        spark, [("list", *entry, 0) for entry in patterns.items()]
    )
    captures_df = make_df(spark, [(url, hour(1)) for url in verdicts], CAPTURE_SCHEMA)
    result_df = classify_captures(captures_df, entries_df.drop("expires_at"))
    assert_rows_equal(result_df.select("url", "verdict"), verdicts.items())


def test_verdicts_match_point_in_time_replay(spark):
    rng = random.Random(0)
    rules_by_url = {
        "https://a.site.example/p/q": [
            "site.example",
            "site.example/p",
            "a.site.example",
        ],
        "https://site.example/p": ["site.example", "site.example/p"],
        "https://other.example/": [],
    }
    rules = rules_by_url["https://a.site.example/p/q"]
    actions = ["remove", "allow", "block"]
    entries = []
    for _ in range(400):
        start = rng.choice([rng.randrange(72), rng.randrange(3000)])
        expiry = rng.choice([None, start + rng.randrange(60)])
        entries.append(
            (rng.choice("xy"), rng.choice(rules), rng.choice(actions), start, expiry)
        )
    sorted_entries = sorted(
        entries, key=lambda e: (e[3], actions.index(e[2]), e[4] is None, e[4] or 0)
    )

    def replay(url, as_of):
        state = {entry[:2]: entry for entry in sorted_entries if entry[3] <= as_of}
        active_rules = [
            (rules.index(rule), action, list_name, rule, hour(start))
            for list_name, rule, action, start, expiry in state.values()
            if rule in rules_by_url[url]
            and action != "remove"
            and (expiry is None or as_of < expiry)
        ]
        return max(active_rules)[1:] if active_rules else ("unlisted", None, None, None)

    captures = [
        (url, ts)
        for url in rules_by_url
        for ts in [*range(-2, 80), *range(80, 3100, 7)]
    ]
    captures_df = make_df(
        spark, [(url, hour(ts)) for url, ts in captures], CAPTURE_SCHEMA
    )
    result_df = classify_captures(captures_df, make_entries_df(spark, entries)).drop(
        "valid_to"
    )
    assert_rows_equal(
        result_df, [(url, hour(ts), *replay(url, ts)) for url, ts in captures]
    )


def test_handles_null_timestamps_duplicates_column_name_collisions_and_empty_inputs(
    spark,
):
    rows = [("//bad.example", hour(ts), "old", "mine", "mine") for ts in (1, 1, None)]
    captures_df = make_df(
        spark, rows, f"{CAPTURE_SCHEMA}, Verdict string, at string, day string"
    )
    entries_df = make_entries_df(
        spark, [("list", "bad.example", "block", 0)]
    ).selectExpr("*", "1 AS rule")
    result_df = classify_captures(captures_df, entries_df).select(
        "at", "day", "verdict"
    )
    assert_rows_equal(
        result_df,
        [("mine", "mine", verdict) for verdict in ("block", "block", "unchecked")],
    )
    unmatched_df = classify_captures(captures_df, entries_df.limit(0)).select("verdict")
    assert_rows_equal(unmatched_df, [("unlisted",), ("unlisted",), ("unchecked",)])
    assert_rows_equal(classify_captures(captures_df.limit(0), entries_df), [])
