"""Parse extract lines into classified, normalised and typed call records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, when

from ringback.functions.columns import evaluate_once
from ringback.functions.lines import (
    SEPARATOR,
    get_field,
    classify_line,
    drop_extra_fields,
    parse_code,
    parse_seconds,
    split_fields,
)
from ringback.functions.numbers import normal_number, number_class

# Fields that require type validation, as (position in the line, column name, parser).
_TYPED_FIELDS = (
    (1, "idp_recieved", parse_seconds),
    (4, "event_type_bscm", parse_code),
    (5, "service_key", parse_code),
    (6, "ext_basic_service_code", parse_code),
)

# Loader counters, mapped to the line shape or number class that each one counts.
LINE_COUNTERS = {
    "good_record": "good",
    "bad_record_too_short": "too_short",
    "bad_record_too_long": "too_long",
    "dropped_7": "dropped_7",
    "dropped_8": "dropped_8",
}
NUMBER_COUNTERS = {
    "normalized_numbers": "normalized",
    "no_need_normalization": "no_need",
    "bad_numbers": "bad",
}
COUNTERS = ("lines", *LINE_COUNTERS, *NUMBER_COUNTERS)


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``fields`` and add ``shape``, ``raw_calling`` and ``raw_called``."""
    fields = col("fields")
    split_expr = split_fields(col("line_text")).alias("fields")
    return lines_df.select("*", evaluate_once(split_expr)).withColumns(
        {
            "shape": classify_line(fields),
            "raw_calling": get_field(fields, 2),
            "raw_called": get_field(fields, 3),
        }
    )


def is_well_formed() -> Column:
    """Return whether a split line has exactly six fields, all non-empty."""
    return col("shape") == "good"


def has_extra_fields() -> Column:
    """Return whether a split line has seven or eight fields."""
    return col("shape").isin("dropped_7", "dropped_8")


def trim_extra_fields(lines_df: DataFrame) -> DataFrame:
    """Drop the extra fields from seven- or eight-field lines and flag them with ``was_wide``."""
    trimmed_text = concat_ws(SEPARATOR, drop_extra_fields(col("fields")))
    return (
        split_lines(lines_df)
        .withColumn(
            "line_text",
            when(has_extra_fields(), trimmed_text).otherwise(col("line_text")),
        )
        .select(*lines_df.columns, has_extra_fields().alias("was_wide"))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Split lines and add the six call-table columns, ``bad_field`` and ``loadable``.

    ``bad_field`` is the position of the first field in a well-formed line that fails type
    validation. A line is ``loadable`` if it is well-formed and has no such field. The six columns
    are only valid for loadable lines.
    """
    fields = col("fields")
    typed_cols = [
        when(is_well_formed(), parse(get_field(fields, position))).alias(name)
        for position, name, parse in _TYPED_FIELDS
    ]
    first_invalid_field = coalesce(
        *(when(col(name).isNull(), position) for position, name, _ in _TYPED_FIELDS)
    )
    return (
        split_lines(lines_df)
        .select("*", evaluate_once(*typed_cols))
        .withColumns(
            {
                "calling_number": normal_number(col("raw_calling")),
                "called_number": normal_number(col("raw_called")),
                "bad_field": when(is_well_formed(), first_invalid_field),
                "loadable": is_well_formed() & first_invalid_field.isNull(),
            }
        )
    )


def counter_columns() -> list[Column]:
    """Return the ``COUNTERS`` aggregates for split lines. Each well-formed line has two numbers."""
    calling_class = number_class(col("raw_calling"))
    called_class = number_class(col("raw_called"))
    shape_counts = [count_if(col("shape") == shape) for shape in LINE_COUNTERS.values()]
    class_counts = [
        count_if(is_well_formed() & (calling_class == kind))
        + count_if(is_well_formed() & (called_class == kind))
        for kind in NUMBER_COUNTERS.values()
    ]
    return [
        count.alias(name)
        for name, count in zip(COUNTERS, [F.count("*"), *shape_counts, *class_counts])
    ]
