"""DuckDB reference queries that the tests compare with the final output of the feed streams."""

from mapwright.functions.customer_lines import EMAIL_PATTERN

_VALIDATED_LINES = f"""
SELECT *, len(split(line, ',')) = 5
          AND regexp_full_match(split(line, ',')[3], '{EMAIL_PATTERN}') AS is_valid
FROM feed_lines
WHERE line_no <> 1
"""

DISTINCT_VALID_LINES = (
    f"SELECT DISTINCT feed, line FROM ({_VALIDATED_LINES}) WHERE is_valid"
)

HOURLY_QUALITY = f"""
SELECT feed, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
       count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER (NOT is_valid) AS invalid_lines
FROM ({_VALIDATED_LINES})
GROUP BY ALL
"""
