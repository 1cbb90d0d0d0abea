"""Line-by-line reference implementation of customer feed cleaning."""

import re
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from tests.support import globe

EMAIL_REGEX = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
NUMBER_REGEX = re.compile(r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *")


def is_valid(line, width=5):
    fields = line.split(",")
    return len(fields) == width and width > 2 and bool(EMAIL_REGEX.fullmatch(fields[2]))


def classify_lines(lines, previous_lines):
    """Return the status of each data line. Both files are given as ``{line_no: line}``."""
    width = len(lines[1].split(",")) if 1 in lines else 0
    known = {line for line_no, line in previous_lines.items() if line_no != 1}
    seen = set()
    result = {}
    for line_no, line in sorted(lines.items()):
        if line_no != 1:
            dedup_status = (
                "duplicate" if line in seen else "known" if line in known else "new"
            )
            result[line_no] = dedup_status if is_valid(line, width) else "invalid"
            seen.add(line)
    return result


def value(field):
    if len(field) > 1 and field[0] == field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field or None


def parse_fields(fields):
    """Parse the fields into five typed values, or return None if they are malformed."""
    values = [value(field) for field in fields]
    numbers = [text for text in values[3:] if text is not None]
    if len(values) != 5 or not all(
        NUMBER_REGEX.fullmatch(n) and abs(float(n)) < 1e20 for n in numbers
    ):
        return None
    context = Context(prec=38, rounding=ROUND_HALF_UP)
    return (
        *values[:3],
        *(t and context.quantize(Decimal(t), Decimal("1e-18")) for t in values[3:]),
    )


def parse_customer(line):
    values = parse_fields(line.split(","))
    return (
        values
        if values and abs(values[3] or 0) <= 90 and abs(values[4] or 0) <= 180
        else None
    )


@cache
def distance(line):
    """Return the distance from the search centre, or None if the line has no valid coordinates."""
    lat, lon = (parse_customer(line) or [None] * 5)[3:]
    return (
        None
        if None in (lat, lon)
        else globe.distance_from_centre(float(lon), float(lat))
    )


def is_nearby(line):
    return distance(line) is not None and distance(line) <= 50000


def classify_monthly_files(tables):
    """Yield (feed, month, line_no, line, status) for each data line in the monthly files."""
    lines_by_file = defaultdict(dict)
    for row in tables.rows("feed_lines"):
        lines_by_file[row.feed, row.feed_month][row.line_no] = row.line
    for (feed, month), lines in lines_by_file.items():
        previous_lines = lines_by_file.get(
            (feed, (month - timedelta(days=1)).replace(day=1)), {}
        )
        for line_no, status in classify_lines(lines, previous_lines).items():
            yield feed, month, line_no, lines[line_no], status


def loaded(tables):
    return [
        row[:4]
        for row in classify_monthly_files(tables)
        if row[4] == "new" and parse_customer(row[3])
    ]
