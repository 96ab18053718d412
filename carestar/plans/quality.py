"""Data-quality reports over raw exports and the stored star.

Column profiles unpivot a table into (column, value) pairs and aggregate
those, instead of one ``count(distinct)`` per column: Spark would expand
every row once per distinct aggregate, while the unpivot is reduced map-side
by value, so a column with few values costs almost nothing and a column with
many costs one shuffle of its distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import (
    duration_micros,
    is_unparseable,
    md5_key,
    parse_amount,
    parse_date,
    parse_event_time,
    parse_timestamp,
    rounded_quotient,
)
from carestar.operators.sequencing import late_rows
from carestar.schemas import EXPORT_COLUMNS, ID_EXPORTS, primary_key
from carestar.sources.exports import ORDER_FILE, ORDER_INDEX, with_row_position


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long(table: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, value) for every cell of ``df``."""
    columns = columns or [c for c in EXPORT_COLUMNS[table]]
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in columns
                ]
            )
        ).alias("_cell"),
    ).select("table_name", "_cell.column_name", "_cell.value")


def staging_column_profile(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empty strings, padded values, exact distinct values and the
    longest value of every column of every export."""
    cells = _union([_long(t, df) for t, df in exports.items()])
    per_value = cells.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    v = F.col("value")
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("_n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when((v != "") & v.rlike(r"^\s|\s$"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("padded"),
        F.count(v).cast("bigint").alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )


def approx_column_distinct_profile(
    exports: Mapping[str, DataFrame], rsd: float = 0.01
) -> DataFrame:
    """Exact row and NULL counts and HyperLogLog++ distinct estimates per column.

    One aggregation with a fixed-size sketch per column, so the shuffle is
    independent of the data's cardinality.
    """
    cells = _union([_long(t, df) for t, df in exports.items()])
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
    )


def _row_struct(table: str) -> F.Column:
    return F.to_json(F.array(*[F.col(c) for c in EXPORT_COLUMNS[table]]))


def duplicate_source_rows_report(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeats per export: distinct rows, extra copies, repeated rows, most copies.

    Rows are compared on all columns (NULL equal to NULL); each row is
    serialised to one text value so that all exports share one aggregation.
    """
    rows = _union(
        [
            df.select(F.lit(t).alias("table_name"), _row_struct(t).alias("_row"))
            for t, df in exports.items()
        ]
    )
    copies = rows.groupBy("table_name", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("table_name").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("repeated_rows"),
        F.max("_copies").cast("bigint").alias("max_copies"),
    )


def repeated_id_conflicts(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Columns whose value differs between the rows of a repeated id.

    Only ids that occur more than once are unpivoted; values are compared
    exactly, with NULL a value of its own.
    """
    frames = []
    for t in ID_EXPORTS:
        df = exports[t]
        copies = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )
        repeated = df.join(copies.select("id"), "id", "left_semi")
        others = [c for c in EXPORT_COLUMNS[t] if c != "id"]
        cells = repeated.select(
            F.lit(t).alias("table_name"),
            "id",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                        for c in others
                    ]
                )
            ).alias("_cell"),
        ).select("table_name", "id", "_cell.column_name", "_cell.value")
        versions = cells.distinct()
        counted = versions.groupBy("table_name", "id", "column_name").agg(
            F.count(F.lit(1)).alias("versions")
        )
        frames.append(
            counted.where(F.col("versions") > 1).join(copies, "id").select(
                "table_name", "id", "column_name", "versions", "copies"
            )
        )
    return _union(frames)


# Links of each fact: (reference, column of the fact, target kind).
FACT_LINKS = {
    "fact_encounters": [
        ("patient", "patient_key", "patient"),
        ("provider", "provider_key", "provider"),
        ("payer", "payer_key", "payer"),
        ("organization", "organization_key", "organization"),
    ],
    "fact_diagnoses": [
        ("patient", "patient_key", "patient"),
        ("encounter", "encounter_key", "encounter_id"),
    ],
    "fact_prescriptions": [
        ("patient", "patient_key", "patient"),
        ("encounter", "encounter_key", "encounter_id"),
        ("payer", "payer_key", "payer_id"),
    ],
    "fact_allergies": [
        ("patient", "patient_key", "patient"),
        ("encounter", "encounter_key", "encounter_id"),
    ],
    "fact_lab_results": [
        ("patient", "patient_key", "patient"),
        ("encounter", "encounter_key", "encounter_id"),
    ],
}


def orphan_reference_report(facts: Mapping[str, DataFrame], targets: DataFrame) -> DataFrame:
    """NULL and unresolved links of every fact.

    ``targets`` lists resolvable values as (kind, target): dimension keys for
    patient, provider, payer and organization, raw ids for ``encounter_id``
    and ``payer_id``.  Links are first counted per distinct value (map-side),
    then the distinct values are matched against the targets.
    """
    links = _union(
        [
            facts[fact].select(
                F.lit(fact).alias("fact_table"),
                F.lit(reference).alias("reference"),
                F.lit(kind).alias("kind"),
                F.col(col).alias("link"),
            )
            for fact, refs in FACT_LINKS.items()
            for reference, col, kind in refs
        ]
    )
    per_link = links.groupBy("fact_table", "reference", "kind", "link").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = targets.select("kind", F.col("target").alias("link"), F.lit(True).alias("_resolved"))
    known = known.distinct()
    matched = per_link.join(known, ["kind", "link"], "left")
    return matched.groupBy("fact_table", "reference").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("link").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("null_links"),
        F.coalesce(
            F.sum(F.when(F.col("link").isNotNull() & F.col("_resolved").isNull(), F.col("_n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("unresolved"),
    )


def reference_targets(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Resolvable link values: hashed dimension keys and raw encounter/payer ids."""
    def ids(table: str) -> DataFrame:
        return exports[table].where(F.col("id").isNotNull()).select("id")

    return _union(
        [
            ids("patients").select(F.lit("patient").alias("kind"), md5_key("id").alias("target")),
            ids("providers").select(F.lit("provider").alias("kind"), md5_key("id").alias("target")),
            ids("payers").select(F.lit("payer").alias("kind"), md5_key("id").alias("target")),
            ids("organizations").select(
                F.lit("organization").alias("kind"), md5_key("id").alias("target")
            ),
            ids("encounters").select(F.lit("encounter_id").alias("kind"), F.col("id").alias("target")),
            ids("payers").select(F.lit("payer_id").alias("kind"), F.col("id").alias("target")),
        ]
    )


# Columns checked by the star load's parsers, per export: (column, kind, row filter).
PARSED_COLUMNS = {
    "patients": [("birthdate", "date"), ("deathdate", "date")],
    "conditions": [("start", "date")],
    "allergies": [("start", "date")],
    "medications": [("start", "date"), ("stop", "date"), ("totalcost", "amount")],
    "encounters": [
        ("start", "timestamp"), ("stop", "timestamp"),
        ("total_claim_cost", "amount"), ("payer_coverage", "amount"),
    ],
    "observations": [("date", "timestamp"), ("value", "numeric_value")],
}

_PARSERS = {
    "date": parse_date,
    "timestamp": parse_timestamp,
    "amount": parse_amount,
    "numeric_value": parse_amount,
}


def quarantine_invalid_rows(ordered_exports: Mapping[str, DataFrame]) -> DataFrame:
    """Every source row the star load cannot use as is.

    ``null_id``: a NULL natural id.  ``unparseable``: a non-blank value whose
    parse fails (observation values only where ``type`` is ``numeric``).
    ``ordered_exports`` must carry the row-order columns.  Problem cells are
    found by a narrow filter first; row positions are attached afterwards.
    """
    frames = []
    for table, df in ordered_exports.items():
        problems = []
        if table in ID_EXPORTS:
            problems.append(
                F.when(
                    F.col("id").isNull(),
                    F.struct(
                        F.lit("id").alias("column"),
                        F.lit("null_id").alias("problem"),
                        F.lit(None).cast("string").alias("raw_value"),
                    ),
                )
            )
        for col, kind in PARSED_COLUMNS.get(table, []):
            bad = is_unparseable(col, _PARSERS[kind](col))
            if kind == "numeric_value":
                bad = bad & (F.col("type") == "numeric")
            problems.append(
                F.when(
                    bad,
                    F.struct(
                        F.lit(col).alias("column"),
                        F.lit("unparseable").alias("problem"),
                        F.col(col).alias("raw_value"),
                    ),
                )
            )
        if not problems:
            continue
        found = df.select(
            F.lit(table).alias("table_name"),
            ORDER_FILE,
            ORDER_INDEX,
            F.explode(F.filter(F.array(*problems), lambda x: x.isNotNull())).alias("_p"),
        )
        positioned = with_row_position(found, table=df)
        frames.append(
            positioned.select("table_name", "row_position", "_p.column", "_p.problem", "_p.raw_value")
        )
    return _union(frames)


def primary_key_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL keys and repeated keys of each stored star table."""
    frames = []
    for name, df in tables.items():
        key = primary_key(name)
        frames.append(
            df.groupBy(F.col(key).alias("_k"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(
                F.sum("_n").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias(
                    "null_keys"
                ),
                F.count("_k").alias("_distinct"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.col("null_keys").cast("bigint"),
                (F.coalesce("rows", F.lit(0)) - F.col("null_keys") - F.col("_distinct"))
                .cast("bigint")
                .alias("repeated_keys"),
            )
        )
    return _union(frames)


# Time column of each time-ordered export.
EVENT_TIME_COLUMN = {
    "encounters": "start",
    "conditions": "start",
    "medications": "start",
    "allergies": "start",
    "observations": "date",
    "procedures": "date",
}


def late_arrival_report(ordered_exports: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose event time is earlier than that of some row before them, per export.

    Lateness is measured against the running maximum of event times in row
    order (see :func:`carestar.operators.sequencing.late_rows`).
    """
    frames = []
    for table, df in ordered_exports.items():
        col = EVENT_TIME_COLUMN[table]
        timed = with_row_position(
            df.select(col, ORDER_FILE, ORDER_INDEX)
        ).select("row_position", parse_event_time(col).alias("_t"))
        walked = late_rows(timed, "_t", "row_position").where(F.col("_t").isNotNull())
        gap = F.when(F.col("_t") < F.col("_prior_max"), duration_micros("_t", "_prior_max"))
        frames.append(
            walked.agg(
                F.count(F.lit(1)).alias("rows_timed"),
                F.count(gap).alias("late_rows"),
                F.coalesce(F.max(gap), F.lit(0)).alias("_gap"),
            ).select(
                F.lit(table).alias("table_name"),
                F.col("rows_timed").cast("bigint"),
                F.col("late_rows").cast("bigint"),
                F.col("_gap"),
                F.lit(3_600_000_000).alias("_per_hour"),
            ).select(
                "table_name",
                "rows_timed",
                "late_rows",
                rounded_quotient("_gap", "_per_hour").alias("max_lateness_hours"),
            )
        )
    return _union(frames)


__all__ = [
    "approx_column_distinct_profile",
    "duplicate_source_rows_report",
    "late_arrival_report",
    "orphan_reference_report",
    "primary_key_check",
    "quarantine_invalid_rows",
    "reference_targets",
    "repeated_id_conflicts",
    "staging_column_profile",
]
