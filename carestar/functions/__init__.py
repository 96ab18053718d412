"""Column expressions: parsing, keys, exact arithmetic.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from carestar.functions.parsing import (
    blank_to_null,
    completed_years,
    duration_micros,
    md5_key,
    parse_amount,
    parse_date,
    parse_event_time,
    parse_timestamp,
    rounded_quotient,
)
