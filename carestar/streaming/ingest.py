"""Streaming ingestion and alerting over export files as they arrive.

Every stream reads an export folder with the declared all-text schema and
keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Exactly-once results come from the sink:

* appends go to Spark's file sink, whose commit log never re-adds a batch;
* the encounter fact drops repeated ids with streaming de-duplication state
  kept in the checkpoint, so an id lands once however often it re-arrives;
* running totals are kept as streaming aggregation state and rewritten whole
  each batch (complete mode), so a replay rewrites the same totals.

Rows are never dropped for arriving late: the hourly counts keep every hour in
state (its size is bounded by hours times codes, not by rows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestar.functions.parsing import (
    WIDE_MONEY,
    md5_key,
    parse_amount,
    parse_timestamp,
)
from carestar.operators.allergens import screen
from carestar.plans import star
from carestar.plans.marts import ELEVATED_BP_THRESHOLDS
from carestar.schemas import export_schema
from carestar.sources.exports import ORDER_FILE, ORDER_INDEX


def watch_path(path: str) -> str:
    """Path a file stream can watch: a folder as is, a single file as a one-file glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An export folder as a stream with its declared schema and row-order columns."""
    reader = spark.readStream.schema(export_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(watch_path(path))
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_INDEX),
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- encounter fact


def encounter_fact_stream(stream: DataFrame) -> DataFrame:
    """Encounter fact rows of a stream, one per id over the stream's whole life.

    Repeated ids are dropped by the stream's own de-duplication state, kept
    in the checkpoint and partitioned by id across the cluster, so a
    micro-batch costs a lookup per arriving row rather than a scan of the
    stored fact.  Among rows of one id the first to arrive wins; rows
    without an id never land.  The state holds every id seen, so a large
    deployment should run it on the RocksDB state store.
    """
    ids = stream.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return star.encounter_rows(ids)


def ingest_encounters(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream encounter exports into the stored encounter fact, once per id.

    The file sink's commit log makes every micro-batch land exactly once,
    also when it is replayed after a stop.
    """
    rows = encounter_fact_stream(read_stream(spark, source, "encounters", max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- lab fact


def lab_fact_stream(stream: DataFrame) -> DataFrame:
    """Lab fact rows of a stream; the key identifies the source file and row."""
    key = F.md5(F.concat_ws("#", F.col(ORDER_FILE), F.col(ORDER_INDEX).cast("string")))
    return star.lab_rows(stream.withColumn("lab_fact_key", key), carry=("lab_fact_key",))


def append_lab_results(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving observation row to the lab fact exactly once."""
    rows = lab_fact_stream(read_stream(spark, source, "observations", max_files_per_trigger))
    writer = rows.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- alerts


def elevated_bp_alert_stream(stream: DataFrame) -> DataFrame:
    """Alerts for readings at or above their blood-pressure threshold."""
    typed = stream.select(
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("code").alias("loinc_code"),
        parse_amount("value").alias("numeric_value"),
        parse_timestamp("date").alias("text_date"),
    )
    return typed.where(_elevated()).select(
        "patient_id",
        "encounter_id",
        F.col("loinc_code").alias("code"),
        F.col("numeric_value").alias("value"),
        F.col("text_date").alias("reading_time"),
    )


def _elevated():
    cond = None
    for code, minimum in ELEVATED_BP_THRESHOLDS.items():
        term = (F.col("loinc_code") == code) & (F.col("numeric_value") >= F.lit(minimum))
        cond = term if cond is None else cond | term
    return cond


def elevated_bp_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write an alert for every arriving elevated blood-pressure reading."""
    alerts = elevated_bp_alert_stream(
        read_stream(spark, source, "observations", max_files_per_trigger)
    )
    writer = alerts.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


def prescription_allergy_alert_stream(stream: DataFrame, allergies: DataFrame) -> DataFrame:
    """Arriving prescriptions screened against the stored allergy fact."""
    rx = star.prescription_rows(stream).select(
        "patient_key", "medication_name", "prescription_start_date"
    )
    pairs = screen(
        rx, allergies, F.col("allergy_start_date") <= F.col("prescription_start_date")
    )
    return pairs.select("patient_key", "medication_name", "prescription_start_date", "allergen")


def prescription_allergy_alerts(
    spark: SparkSession,
    source: str,
    allergies: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write alert rows for arriving prescriptions that name a recorded allergen.

    The sink holds every alert row as produced; readers take the distinct set
    (see :func:`distinct_alerts`).
    """
    alerts = prescription_allergy_alert_stream(
        read_stream(spark, source, "medications", max_files_per_trigger), allergies
    )
    writer = alerts.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


def distinct_alerts(spark: SparkSession, sink: str) -> DataFrame:
    schema = "patient_key string, medication_name string, prescription_start_date date, allergen string"
    return spark.read.schema(schema).parquet(sink).distinct()


# ---------------------------------------------------------------- running aggregates


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def hourly_vital_count_stream(stream: DataFrame) -> DataFrame:
    """Vital-sign readings per code and event-time hour (every row in its own hour)."""
    timed = stream.where(F.col("category") == "vital-signs").select(
        "code",
        parse_timestamp("date").alias("_t"),
        parse_amount("value").alias("_v"),
    ).where(F.col("_t").isNotNull())
    return timed.groupBy(F.window("_t", "1 hour").start.alias("window_start"), "code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("_v").alias("numeric_readings"),
        F.max("_v").alias("max_value"),
    )


def hourly_vital_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-hour vital-sign counts in a sink table, late rows included."""
    counts = hourly_vital_count_stream(
        read_stream(spark, source, "observations", max_files_per_trigger)
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(writer, checkpoint, available_now)


def payer_running_total_stream(stream: DataFrame) -> DataFrame:
    """Claims and billed and covered totals per hashed payer, repeats counted."""
    return stream.groupBy(md5_key("payer").alias("payer_key")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(parse_amount("total_claim_cost")).cast(WIDE_MONEY).alias("billed"),
        F.sum(parse_amount("payer_coverage")).cast(WIDE_MONEY).alias("covered"),
    )


def payer_running_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running claim totals per payer in a sink table."""
    totals = payer_running_total_stream(
        read_stream(spark, source, "encounters", max_files_per_trigger)
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
    return _start(writer, checkpoint, available_now)
