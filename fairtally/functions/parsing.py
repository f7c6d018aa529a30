"""Parsers for two text formats: ``x1,...,xD,label`` point lines and single-integer item lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairtally.functions.vectors import all_finite

# A decimal number with an optional sign, exponent and surrounding spaces.
_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"

# Possessive quantifiers keep matching time linear and stack depth constant on very long lines.
_POINT_LINE_PATTERN = rf"\A(?:{_NUMBER_PATTERN},)++[^,]++\z"
_ITEM_LINE_PATTERN = r"\A[+-]?+[0-9]++\z"


class MalformedInputError(ValueError):
    """Raised when a job in strict mode encounters an invalid input line."""


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``features`` and ``grp``; set a ``fault`` code on invalid lines.

    Fields are split at every comma, with no header or quoting, and the label is not trimmed.
    """
    label_expr = "substring_index(line, ',', -1)"
    coordinates_expr = (
        f"split(left(line, length(line) - length({label_expr}) - 1), ',')"
    )
    numbers_expr = f"IF(line RLIKE r'{_POINT_LINE_PATTERN}', CAST({coordinates_expr} AS ARRAY<DOUBLE>), NULL)"
    error_expr = f"""CASE
        WHEN {all_finite("numbers")} THEN NULL
        WHEN numbers IS NOT NULL THEN 'not_finite'
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN NOT contains(line, ',') THEN 'no_coordinates'
        WHEN endswith(line, ',') THEN 'no_label'
        ELSE 'bad_number' END"""
    validated = lines.selectExpr("*", f"{numbers_expr} AS numbers").selectExpr(
        "*", f"{error_expr} AS fault"
    )
    # A generator blocks predicate pushdown, which would duplicate the parsing in later filters.
    output_expr = f"""inline(array(struct(
        IF(fault IS NULL, numbers, NULL) AS features,
        IF(fault IS NULL, {label_expr}, NULL) AS grp,
        fault)))"""
    return validated.selectExpr(*lines.columns, output_expr)


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse signed 64-bit integers into ``item``; set a ``fault`` code on all other lines."""
    is_integer = f"line RLIKE r'{_ITEM_LINE_PATTERN}'"
    item_expr = f"IF({is_integer}, try_cast(line AS BIGINT), NULL) AS item"
    error_expr = f"""CASE
        WHEN item IS NOT NULL THEN NULL
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN {is_integer} THEN 'out_of_range'
        ELSE 'malformed' END AS fault"""
    return lines.selectExpr("*", item_expr).selectExpr("*", error_expr)


def raise_on_parse_errors(parsed: DataFrame) -> None:
    """Raise :class:`MalformedInputError` with a sample line if any row has a ``fault``."""
    for row in parsed.filter("fault IS NOT NULL").select("line", "fault").take(1):
        raise MalformedInputError(f"unusable line ({row.fault}): {row.line!r:.200}")
