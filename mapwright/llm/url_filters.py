"""Classify web captures against the block and allow lists in effect when each page was fetched.

Lists change over time, for example when a hijacked domain is listed and later delisted. Each dated
entry is valid until the next entry for the same rule and list, and an as-of join finds the entries
valid at a capture's timestamp. The as-of join is implemented as two equi-joins. The first looks up
the days on which the rule changed, and the second fetches only the intervals that start on the
latest such day. This avoids joining a capture to a rule's full history, and avoids sorting all
captures of a large host in one task.

Uses only built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    array_sort,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    try_url_decode,
    unix_seconds,
    when,
)

from mapwright.functions.arrays import count_at_most, flat_map, let
from mapwright.llm.rows import named, unpack_row, pack_row
from mapwright.operators.layers import with_columns_once
from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint

# In ascending priority, which breaks ties between entries with the same rule, list and timestamp.
ACTIONS = ("remove", "allow", "block")
DAY_SECONDS = 86_400
# Optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s:/?#@]+)(?::\d*)?(/[^?#]*?)?(?:[?#]|\s*$)"
)
IP_ADDRESS_PATTERN = r"^(?:\[.*|[\d.]+)$"
RULE_KEY = ("list_name", "rule")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return intervals as ``list_name``, ``rule``, ``action``, ``valid_from`` and ``valid_to``.

    ``entries`` has ``list_name``, ``pattern``, ``action`` and ``effective_at``, and optionally
    ``expires_at``. A pattern is a domain (including subdomains) with an optional path prefix;
    ``rule`` is its normalized form. The action is 'block', 'allow' or 'remove'. An interval
    includes its start and ends at the next entry for the same rule and list, or at its expiry if
    that is earlier. ``valid_to`` is null if there is neither.

    Entries without a host, a date or a known action are ignored, and a null list name becomes ''.
    Timestamp ties are broken by action ('block', then 'allow', then 'remove'), then latest expiry.
    """
    _, intervals = _build_rule_timelines(entries)
    return intervals.select(*RULE_KEY, "action", "valid_from", "valid_to")


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add each capture's ``verdict`` and the matching interval from ``build_validity_intervals``.

    Entries valid at fetch time are ranked by longest domain, longest path, 'block' before 'allow',
    and finally list name descending. The verdict is the top entry's action, 'unlisted' if nothing
    matches, or 'unchecked' if the URL has no host or the timestamp is null. Scheme, user, port,
    query, fragment and host case are ignored; percent-encoding and dot segments are resolved.

    Returns one row per capture, including duplicates. If ``entries`` is empty, no capture is
    listed. The new columns overwrite existing columns of the same name.
    """
    change_days, intervals = _build_rule_timelines(entries)
    max_rule_sizes = intervals.agg(F.max("labels"), F.max("segments")).first()
    max_change_days = change_days.agg(F.max(F.size("days"))).first()[0]
    fetch_time = named(fetched_at_col).cast("timestamp").alias("at")
    packed = captures.select(
        pack_row(captures), named(url_col).alias("url"), fetch_time
    )

    rules = _candidate_rules(*(size or 0 for size in max_rule_sizes))
    candidates = _with_domain_and_path(packed.select("url", "at"), "url").select(
        "url", "at", explode(rules).alias("rule")
    )
    as_of_day = get(
        "days", count_at_most(col("days"), col("at"), max_change_days or 0) - 1
    )
    dated_candidates = lookup_join(candidates, change_days, ["rule"]).select(
        "url", "at", *RULE_KEY, as_of_day.alias("day")
    )
    has_ended = coalesce(col("valid_to") <= col("at"), lit(False))
    valid_matches = lookup_join(dated_candidates, intervals, [*RULE_KEY, "day"]).filter(
        (col("valid_from") <= col("at")) & ~has_ended
    )
    entry = struct("labels", "segments", "action", *RULE_KEY, "valid_from", "valid_to")
    best_matches = valid_matches.groupBy("url", "at").agg(F.max(entry).alias("entry"))

    is_checked = (_extract_host(col("url")) != "") & col("at").isNotNull()
    verdict = coalesce("entry.action", when(is_checked, "unlisted"), lit("unchecked"))
    classified = lookup_join(packed, best_matches, ["url", "at"], "left")
    classified = classified.select("row", verdict.alias("verdict"), "entry.*")
    return unpack_row(classified, "verdict", *RULE_KEY, "valid_from", "valid_to")


def _build_rule_timelines(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``days`` on which each rule changed, and its intervals keyed by start ``day``.

    Each day is identified by the timestamp of its first change.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    entries = entries.select(
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        regexp_replace("pattern", r"^\s*\*?\.", "").alias("pattern"),
        array_position(lit(list(ACTIONS)), lower("action")).cast("int").alias("force"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        expiry.cast("timestamp").alias("expiry"),
    ).filter((col("force") > 0) & col("valid_from").isNotNull())
    num_labels = F.size("domain")
    num_segments = F.size("path")
    top_priority_change = F.max(struct("force", col("expiry").isNull(), "expiry"))
    epoch_day = floor(unix_seconds("valid_from") / DAY_SECONDS)
    day_window = Window.partitionBy(*RULE_KEY, epoch_day).orderBy("valid_from")
    changes = checkpoint(
        _with_domain_and_path(entries, "pattern")
        .filter(num_labels > 0)
        .withColumns(
            {
                "rule": _build_rule(num_labels, num_segments),
                "labels": num_labels,
                "segments": num_segments,
            }
        )
        .groupBy(*RULE_KEY, "labels", "segments", "valid_from")
        .agg(top_priority_change.alias("change"))
        .withColumn("day", first("valid_from").over(day_window))
        .withColumn("next_that_day", lead("valid_from").over(day_window))
    )
    days = array_sort(collect_set("day"))
    change_days = checkpoint(changes.groupBy(*RULE_KEY).agg(days.alias("days")))

    shifted_days = F.slice("days", 2, F.size("days")).alias("next_day")
    next_days = change_days.select(*RULE_KEY, inline(arrays_zip("days", shifted_days)))
    next_change = coalesce("next_that_day", "next_day")
    intervals = changes.join(
        next_days.withColumnRenamed("days", "day"), [*RULE_KEY, "day"]
    ).select(
        *RULE_KEY,
        "labels",
        "segments",
        "day",
        element_at(lit(list(ACTIONS)), col("change.force")).alias("action"),
        "valid_from",
        least(next_change, "change.expiry").alias("valid_to"),
    )
    is_non_empty = coalesce(col("valid_from") < col("valid_to"), lit(True))
    return change_days, checkpoint(
        intervals.filter((col("action") != "remove") & is_non_empty)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    # Browsers treat a backslash as a slash.
    return regexp_extract(translate(url, "\\", "/"), URL_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return btrim(lower(_extract_url_part(url, 1)), lit("."))


def _with_domain_and_path(df: DataFrame, url_col: str) -> DataFrame:
    """Add arrays of ``domain`` labels and ``path`` segments. An IP address is a single label."""

    def split_host(host: Column) -> Column:
        labels = array_remove(split(host, r"\."), "")
        return when(host.rlike(IP_ADDRESS_PATTERN), array(host)).otherwise(labels)

    def decode_path(path: Column) -> Column:
        return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(F.size(acc) - 1, lit(0)))
        return (
            when((segment == "") | (segment == "."), acc)
            .when(segment == "..", parent)
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(let(_extract_url_part(col(url_col), 2), decode_path), "/")
    return with_columns_once(
        df,
        domain=let(_extract_host(col(url_col)), split_host),
        path=aggregate(segments, array().cast("array<string>"), resolve_segment),
    )


def _build_rule(num_labels: Column, num_segments: Column) -> Column:
    """Join the last ``num_labels`` domain labels and the first ``num_segments`` path segments."""
    domain = array_join(F.slice("domain", -num_labels, num_labels), ".")
    return concat_ws("/", domain, F.slice("path", 1, num_segments))


def _candidate_rules(max_labels: int, max_segments: int) -> Column:
    """Return all rules that could match a URL, skipping those longer than any listed rule."""
    label_counts = array_remove(
        sequence(lit(0), least(F.size("domain"), lit(max_labels))), 0
    )
    depths = sequence(lit(0), least(F.size("path"), lit(max_segments)))
    rules = flat_map(
        label_counts,
        lambda count: transform(depths, lambda depth: _build_rule(count, depth)),
    )
    return when(col("domain").isNotNull(), rules)
