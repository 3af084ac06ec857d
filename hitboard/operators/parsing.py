"""Parse raw log lines into typed entries and rejects, in batch or streaming jobs.

Parsing dominates the cost of a job on raw lines, so there are two equivalent code paths. The fast
path matches typical lines with one cheap regex and splits them on spaces. Only the remaining few
percent go through the full pattern and date arithmetic. Both paths run in generated JVM code,
unused fields are never extracted, and no input raises an exception.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract

from hitboard.functions.log_line import (
    BYTES_PATTERN,
    LINE_PATTERN,
    RESERVED_VISITOR,
    SHORT_MONTHS,
    TIME_PATTERN,
    FAST_PATH_LINE_PATTERN,
)
from hitboard.functions.text import with_pushdown_barrier, extract_regex_groups, quoted

ENTRY_TYPES = {
    "visitor": "string",
    "client_identity": "string",
    "auth_user": "string",
    "date_time_str": "string",
    "day": "string",
    "request": "string",
    "url": "string",
    "status_code": "int",
    "bytes_sent": "bigint",
}
ENTRY_FIELDS = tuple(ENTRY_TYPES)
ENTRY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_TYPES.items()
)

# Rejection reasons in priority order; the first that applies is reported.
REJECT_REASONS = ("no_match", "bad_timestamp", "bad_bytes", "reserved_visitor")

_LINE_GROUPS = (
    "visitor",
    "identity",
    "user",
    "time",
    "zone",
    "method",
    "status",
    "bytes",
    "url",
)
_TIME_GROUPS = ("day", "month", "year", "hour", "minute", "second")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``value`` column, keeping both valid and rejected rows.

    Adds ``reason`` (null for a valid line) and these columns, which are null for a rejected line:
    the ``ENTRY_FIELDS``, ``logged_at`` (the local timestamp as logged), ``offset_minutes`` (its UTC
    offset) and ``trailer`` (the text after the bytes field).
    """
    matched = lines.withColumn(
        "_usual_url",
        with_pushdown_barrier(regexp_extract("value", FAST_PATH_LINE_PATTERN, 1)),
    )
    matched = _with_regex_groups(
        matched,
        "_line",
        expr("if(_usual_url = '', value, NULL)"),
        LINE_PATTERN,
        _LINE_GROUPS,
    )
    matched = _with_regex_groups(
        matched, "_time", col("_line.time"), TIME_PATTERN, _TIME_GROUPS
    )

    fast_path_exprs = _fast_path_field_exprs()
    general_exprs = _general_field_exprs()
    classified = matched.selectExpr(
        "*",
        "substring_index(substring_index(value, ' ', 4), '[', -1) AS _usual_time",
        f"""CASE WHEN _usual_url <> '' THEN NULL
                 WHEN _line IS NULL THEN 'no_match'
                 WHEN _time IS NULL THEN 'bad_timestamp'
                 WHEN {general_exprs["bytes_sent"]} IS NULL THEN 'bad_bytes'
                 WHEN _line.visitor = '{RESERVED_VISITOR}' THEN 'reserved_visitor'
            END AS reason""",
    )
    fields = (
        f"CASE WHEN _usual_url <> '' THEN {fast_path_exprs[name]} WHEN reason IS NULL THEN {general_exprs[name]} END AS {name}"
        for name in general_exprs
    )
    return classified.selectExpr(*map(quoted, lines.columns), "reason", *fields)


def is_valid() -> Column:
    """Return a predicate that matches the valid rows of ``classify_lines``."""
    return col("reason").isNull()


def parse_entries(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid lines with ``value`` replaced by the ``ENTRY_FIELDS``.

    ``extra_columns`` names additional columns of ``classify_lines`` to keep.
    """
    passthrough_columns = [column for column in lines.columns if column != "value"]
    return (
        classify_lines(lines)
        .filter(is_valid())
        .select(*passthrough_columns, *ENTRY_FIELDS, *extra_columns)
    )


def find_rejects(lines: DataFrame) -> DataFrame:
    """Return the rows that ``parse_entries`` rejects, unchanged, with their ``reason``."""
    return classify_lines(lines).filter(~is_valid()).select(*lines.columns, "reason")


def status_filter(
    include: Collection[int] = (), exclude: Collection[int] = ()
) -> Column:
    """Return a predicate for ``status_code`` in ``include`` and not in ``exclude``; an empty list is ignored."""
    status = col("status_code")
    is_included = status.isin(*include) if include else lit(True)
    return (
        is_included & ~coalesce(status.isin(*exclude), lit(False))
        if exclude
        else is_included
    )


def _fast_path_field_exprs() -> dict[str, str]:
    """Return the SQL for each field of a fast-path line, whose tokens and timestamp digits have fixed positions."""

    def token_expr(position: int) -> str:
        return f"substring_index(substring_index(value, ' ', {position}), ' ', -1)"

    day = "left(_usual_time, 2)"
    year = "substr(_usual_time, 8, 4)"
    time_of_day = "substr(_usual_time, 13)"
    month = _month_number_expr("substr(_usual_time, 4, 3)", SHORT_MONTHS)
    return {
        "visitor": "substring_index(value, ' ', 1)",
        "client_identity": token_expr(2),
        "auth_user": token_expr(3),
        "date_time_str": "_usual_time",
        "day": f"concat({year}, {month}, {day})",
        "request": f"substr({token_expr(6)}, 2)",
        "url": "_usual_url",
        "status_code": f"int({token_expr(9)})",
        "bytes_sent": f"bigint(replace({token_expr(10)}, '-', '0'))",
        "logged_at": f"cast(concat({year}, '-', {month}, '-', {day}, ' ', {time_of_day}) AS timestamp_ntz)",
        "offset_minutes": _offset_minutes_expr(f"left({token_expr(5)}, 5)"),
        "trailer": "substr(value, length(substring_index(value, ' ', 10)) + 1)",
    }


def _general_field_exprs() -> dict[str, str]:
    """Return the SQL for each field of any valid line, using the capture groups in ``_line`` and ``_time``."""
    month_name = (
        f"translate(left(_time.month, 3), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    month_start = f"make_date(int(_time.year), int({_month_number_expr(month_name, map(str.lower, SHORT_MONTHS))}), 1)"
    # Offset from the start of the month so that out-of-range values such as day 32 or hour 25 roll over.
    logged_date = f"date_add({month_start}, int(_time.day) - 1)"
    seconds = (
        "(bigint(_time.hour) * 3600 + bigint(_time.minute) * 60 + bigint(_time.second))"
    )
    return {
        "visitor": "_line.visitor",
        "client_identity": "_line.identity",
        "auth_user": "_line.user",
        "date_time_str": "_line.time",
        "day": f"replace(string(date_add({logged_date}, int({seconds} div 86400))), '-', '')",
        "request": "_line.method",
        "url": "_line.url",
        "status_code": "int(_line.status)",
        "bytes_sent": f"""CASE WHEN _line.bytes = '-' THEN 0
                               WHEN _line.bytes RLIKE r'{BYTES_PATTERN}' THEN try_cast(_line.bytes AS bigint) END""",
        "logged_at": f"cast({logged_date} AS timestamp_ntz) + {seconds} * INTERVAL '1' SECOND",
        "offset_minutes": _offset_minutes_expr("_line.zone"),
        "trailer": f"regexp_replace(value, r'^{LINE_PATTERN}', '')",
    }


def _month_number_expr(name_expr: str, month_names: Iterable[str]) -> str:
    map_entries = ", ".join(
        f"'{month}', '{number:02}'" for number, month in enumerate(month_names, start=1)
    )
    return f"map({map_entries})[{name_expr}]"


def _offset_minutes_expr(zone_expr: str) -> str:
    return f"int(int({zone_expr}) div 100 * 60 + int({zone_expr}) % 100)"


def _with_regex_groups(
    df: DataFrame, name: str, text: Column, pattern: str, groups: Sequence[str]
) -> DataFrame:
    """Add a struct of the pattern's capture ``groups``; it is null where ``text`` doesn't begin with the pattern."""
    fields = ", ".join(
        f"{name}_groups[{index}] AS {group}" for index, group in enumerate(groups)
    )
    matched = df.withColumn(
        f"{name}_groups",
        with_pushdown_barrier(extract_regex_groups(text, pattern, groups)),
    )
    return matched.selectExpr(
        "*", f"if({name}_groups[0] <> '', struct({fields}), NULL) AS {name}"
    )
