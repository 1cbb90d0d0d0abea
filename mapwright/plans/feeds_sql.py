"""DuckDB reference queries for the feed and customer jobs, used by tests to verify their output."""

from mapwright.functions.customer_lines import EMAIL_PATTERN

FEED_LINE_STATUS = f"""
SELECT l.feed, l.feed_month, l.line_no, l.line,
       CASE
           WHEN (len(split(l.line, ',')) = len(split(h.line, ','))
                 AND regexp_full_match(split(l.line, ',')[3], '{EMAIL_PATTERN}')) IS NOT TRUE
               THEN 'invalid'
           WHEN l.line_no > min(l.line_no) OVER (PARTITION BY l.feed, l.feed_month, l.line)
               THEN 'duplicate'
           WHEN EXISTS (
               FROM feed_lines p
               WHERE p.feed = l.feed AND p.line = l.line AND p.line_no <> 1
                 AND p.feed_month = l.feed_month - INTERVAL 1 MONTH
           ) THEN 'known'
           ELSE 'new'
       END AS status
FROM feed_lines l
LEFT JOIN feed_lines h ON h.feed = l.feed AND h.feed_month = l.feed_month AND h.line_no = 1
WHERE l.line_no <> 1
"""

CLEAN_CUSTOMER_FEED = rf"""
WITH fields AS (
    SELECT feed, feed_month, line_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN split(line, ',')] AS v
    FROM ({FEED_LINE_STATUS})
    WHERE status = 'new'
), typed AS (
    SELECT feed, feed_month, line_no, v[1] AS first_name, v[2] AS last_name, v[3] AS email,
           try_cast(v[4] AS DECIMAL(38, 18)) AS lat, try_cast(v[5] AS DECIMAL(38, 18)) AS lon
    FROM fields
    WHERE len(v) = 5
      AND (v[4] IS NULL OR v[4] ~ '[-+.0-9eE ]+' AND abs(try_cast(v[4] AS DOUBLE)) <= 90)
      AND (v[5] IS NULL OR v[5] ~ '[-+.0-9eE ]+' AND abs(try_cast(v[5] AS DOUBLE)) <= 180)
)
SELECT *,
       CASE WHEN lat IS NOT NULL THEN lon::VARCHAR::DOUBLE END AS geo_lon,
       CASE WHEN lon IS NOT NULL THEN lat::VARCHAR::DOUBLE END AS geo_lat
FROM typed
"""

FEED_LOAD_REPORT = f"""
SELECT feed, feed_month,
       count(status) AS data_lines,
       count(*) FILTER (status IN ('known', 'new')) AS valid_lines,
       count(*) FILTER (status = 'invalid') AS invalid_lines,
       count(*) FILTER (status = 'duplicate') AS duplicate_lines,
       count(*) FILTER (status = 'known') AS known_lines,
       count(*) FILTER (status = 'new') AS final_lines,
       '20241202063000' AS run_stamp,
       'CUSTOMERS_LOAD_12022024.dat' AS report_name,
       concat('Lines received: ', data_lines, chr(10), 'Lines after cleaning: ', final_lines)
           AS report_text
FROM (SELECT DISTINCT feed, feed_month FROM feed_lines)
LEFT JOIN ({FEED_LINE_STATUS}) USING (feed, feed_month)
GROUP BY feed, feed_month
"""

CUSTOMER_UPSERT = f"""
SELECT feed, lower(email) AS email_key, first_name, last_name, lat, lon,
       min(feed_month) OVER customer AS first_month,
       max(feed_month) OVER customer AS last_month,
       count(*) OVER customer AS versions
FROM ({CLEAN_CUSTOMER_FEED})
WINDOW customer AS (PARTITION BY feed, lower(email))
QUALIFY row_number() OVER (customer ORDER BY feed_month DESC, line_no DESC) = 1
"""
