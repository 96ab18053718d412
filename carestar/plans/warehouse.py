"""Stored warehouse: staging tables, the star schema and published marts.

Tables are Parquet tables registered in the session catalog under a staging
and a star namespace.  Loads are idempotent and restartable:

* every star table has a unique key (hashed natural id, or the stable row key
  of event facts), and a load appends only rows whose key is not stored yet
  (``insert_if_absent``), so the stored row always wins;
* a load stopped part way — after some tables, or inside one — is completed
  by running it again: rows already committed are skipped, the rest are added,
  and a repeated run adds nothing;
* a merge that must update rows (``upsert``) writes the merged table to a new
  folder and then points the table at it, so readers see the old or the new
  version, never a mix.

The rows a step appends are read back from the files its write committed, so
the rows appended and the rows reported (or folded into a mart) are the same
set even if a task was recomputed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans import marts, quality, star
from carestar.plans.star import BUILDERS
from carestar.schemas import (
    DIMENSIONS,
    EVENT_FACTS,
    EXPORTS,
    STAR_SCHEMAS,
    STAR_SOURCE,
    STAR_TABLES,
    ddl,
    primary_key,
    staging_name,
)
from carestar.sources.exports import with_row_order

MART_NAMES = (
    "hypertension_cohort_progression",
    "medication_allergy_safety_alerts",
    "provider_utilization_performance",
    "payer_claim_leakage",
)


def view_name(mart: str) -> str:
    return f"vw_{mart}"


class NullKeyError(ValueError):
    """A batch holds rows without a primary key."""


NULL_KEY_MARK = "carestar: NULL primary key in"


# Star tables stored bucketed by their key: the facts, which grow largest.  A
# load's anti-join against the stored keys then shuffles only the new batch,
# and the key check reads each bucket where it lies.
BUCKETED_TABLES: tuple[str, ...] = ("fact_encounters", *EVENT_FACTS)


class Warehouse:
    """A warehouse rooted at one folder, with a staging and a star namespace."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        star_db: str = "dw",
        staging_db: str = "staging",
        as_of: dt.date | str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.star_db = star_db
        self.staging_db = staging_db
        self.as_of = as_of
        # Buckets of new fact tables; tables already created keep their own.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # ------------------------------------------------------------ namespaces

    def table_name(self, table: str) -> str:
        db = self.staging_db if table.startswith("staging_") else self.star_db
        return f"`{db}`.`{table}`"

    def create(self) -> None:
        """Create both namespaces and the nine star tables if absent."""
        for db in (self.staging_db, self.star_db):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'"
            )
        for table in STAR_TABLES:
            bucketed = (
                f"CLUSTERED BY (`{primary_key(table)}`) INTO {self.buckets} BUCKETS "
                if table in BUCKETED_TABLES
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table_name(table)} "
                f"({ddl(STAR_SCHEMAS[table])}) USING parquet OPTIONS (compression 'zstd') {bucketed}"
                f"LOCATION '{self.root}/{self.star_db}.db/{table}'"
            )

    def bucket_count(self, table: str) -> int | None:
        """The number of buckets of a stored table, or None if it is not bucketed."""
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(table)}").collect():
            if row.col_name == "Num Buckets":
                return int(row.data_type)
        return None

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.table_name(table))

    def rows(self, table: str) -> int:
        return self.table(table).count()

    # ------------------------------------------------------------ staging

    def stage(self, exports: Mapping[str, DataFrame], concurrent_tables: int = 4) -> dict[str, int]:
        """Write landed exports as staging tables ``staging_<name>``; return their row counts.

        Up to ``concurrent_tables`` are written at once, so that small exports don't wait for large ones.
        """
        self.create()

        def write(name: str) -> int:
            target = self.table_name(staging_name(name))
            exports[name].write.mode("overwrite").format("parquet").option("compression", "zstd").saveAsTable(target)
            return self.spark.table(target).count()

        with ThreadPoolExecutor(max_workers=concurrent_tables, thread_name_prefix="stage") as pool:
            counts = list(pool.map(write, exports))
        return {staging_name(name): count for name, count in zip(exports, counts, strict=True)}

    def staged(self, name: str) -> DataFrame:
        """A staging table with its row-order columns."""
        return with_row_order(self.spark.table(self.table_name(staging_name(name))))

    # ------------------------------------------------------------ writes

    def insert_if_absent(self, table: str, batch: DataFrame) -> DataFrame:
        """Append the rows of ``batch`` whose key is not stored; never update.

        ``batch`` must hold unique keys.  A NULL key fails the load, so it
        commits nothing and :class:`NullKeyError` is raised.  The rows returned
        are read from the files that the append has committed, so they are what
        was stored, even if a task is recomputed.  A bucketed table gets one file per bucket.
        """
        return self.append_new(table, batch)[0]

    def append_new(
        self, table: str, batch: DataFrame, unseen: bool = False, placed: bool = False
    ) -> tuple[DataFrame, list[str]]:
        """The rows appended, and the names of the files that hold them.

        ``unseen`` promises that no key of the batch is stored; the stored keys are then not read.
        ``placed`` says that the rows already lie as the table's buckets do.
        """
        key = primary_key(table)
        cols = STAR_SCHEMAS[table].fieldNames()
        buckets = self.bucket_count(table)
        # Moved before they are compared, as the stored keys lie in the same buckets.
        rows = batch.repartition(buckets, key) if buckets and not placed else batch
        before = self.files(table)
        if before and not unseen:
            rows = rows.join(self.table(table).select(key), key, "left_anti")
        guarded = F.when(
            F.col(key).isNull(), F.raise_error(F.lit(f"{NULL_KEY_MARK} {table}.{key}"))
        ).otherwise(F.col(key))
        try:
            rows.select(*[guarded.alias(c) if c == key else F.col(c) for c in cols]).write.insertInto(self.table_name(table))
        except Exception as exc:
            if NULL_KEY_MARK in str(exc):
                raise NullKeyError(f"{table}: batch has rows without {key}") from exc
            raise
        added = sorted(self.files(table) - before)
        return self.table(table).where(F.col("_metadata.file_name").isin(added)), added

    def files(self, table: str) -> set[str]:
        """Names of the files that a stored table consists of."""
        return {path.rsplit("/", 1)[-1] for path in self.table(table).inputFiles()}

    def upsert(self, table: str, batch: DataFrame) -> None:
        """Replace stored rows by the batch's rows of the same key, insert the rest.

        The merged table is written to a new folder, then the table is pointed
        at it.
        """
        key = primary_key(table)
        cols = STAR_SCHEMAS[table].fieldNames()
        batch = batch.select(*cols)
        kept = self.table(table).join(batch.select(key), key, "left_anti")
        merged = kept.unionByName(batch)
        suffix = uuid.uuid4().hex[:12]
        location = f"{self.root}/{self.star_db}.db/{table}__{suffix}"
        buckets = self.bucket_count(table)
        if buckets:
            # Written through a table of the same bucketing, so the files
            # follow the stored table's bucket layout.
            staged = self.table_name(f"{table}__{suffix}")
            merged.write.format("parquet").bucketBy(buckets, key).option("path", location).saveAsTable(staged)
            self.spark.sql(f"DROP TABLE {staged}")
        else:
            merged.write.parquet(location)
        self.spark.sql(f"ALTER TABLE {self.table_name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.table_name(table))

    # ------------------------------------------------------------ star load

    def build(self, table: str, exports: Mapping[str, DataFrame]) -> DataFrame:
        """One star table from exports (dimension and encounter builders need row order)."""
        source = exports[STAR_SOURCE[table]]
        if table == "dim_patients":
            return star.dim_patients(source, self.as_of)
        return BUILDERS[table](source)

    def load_star(
        self,
        exports: Mapping[str, DataFrame],
        tables: Iterable[str] = STAR_TABLES,
        concurrent_tables: int = 4,
    ) -> dict[str, int]:
        """Load star tables from exports, inserting only keys not stored yet.

        The tables are independent, so up to ``concurrent_tables`` of them are
        loaded at once as concurrent Spark jobs (a small dimension then does
        not hold the cluster idle while a large fact waits).  Meanwhile the
        source rows that cannot be used as they are go to the quarantine table.
        The keys of the appended rows are checked: stored keys were unique before, and
        none of them was appended again.  Returns the number of rows appended per
        table; the first failure is raised.
        """
        self.create()
        tables = list(tables)

        def load(table: str) -> int:
            if table in EVENT_FACTS:
                added, _ = self.append_export(table, exports[STAR_SOURCE[table]])
            else:
                added, _ = self.append_rows_with_ids(table, exports)
            check = quality.primary_key_check({table: added}).first()
            if check.null_keys or check.repeated_keys:
                raise ValueError(f"star load stored NULL or repeated keys in {table}")
            return check.rows

        workers = max(1, min(concurrent_tables, len(tables))) + 1
        with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="star-load") as pool:
            quarantined = pool.submit(self.store_quarantine, exports)
            counts = list(pool.map(load, tables))
            quarantined.result()
        return dict(zip(tables, counts))

    def load_star_strictly(self, exports: Mapping[str, DataFrame]) -> DataFrame:
        """Load only the star tables whose whole source is usable; refuse the others.

        A refused table gets no row at all.  Returns ``table_name, problems, loaded,
        rows_stored`` per table, where problems are the source's rows in the quarantine table.
        """
        found = self.store_quarantine(exports).groupBy("table_name").count().collect()
        problems = {row.table_name: row["count"] for row in found}
        passed = [t for t in STAR_TABLES if not problems.get(STAR_SOURCE[t])]
        if passed:
            self.load_star(exports, passed)
        count = F.create_map(*[F.lit(x) for t in STAR_TABLES for x in (t, problems.get(STAR_SOURCE[t], 0))])
        return self.stored_counts().select(
            "table_name",
            count[F.col("table_name")].cast("bigint").alias("problems"),
            F.col("table_name").isin(passed).alias("loaded"),
            "rows_stored",
        )

    def append_events(self, table: str, export: DataFrame, export_id: str) -> DataFrame:
        """Append one delivery of events to a stored event fact; return the rows added.

        The row keys include ``export_id``: a row that equals one of another export
        is an event of its own, while a delivery that arrives again adds nothing.
        """
        return self.append_export(table, export, export_id)[0]

    def append_export(
        self, table: str, export: DataFrame, export_id: str | None = None, unseen: bool = False
    ) -> tuple[DataFrame, list[str]]:
        """Append an event export as :meth:`append_new` does, moving its rows only once."""
        buckets = self.bucket_count(table)
        return self.append_new(table, star.placed_events(table, export, buckets, export_id), unseen, placed=True)

    def append_rows_with_ids(self, table: str, exports: Mapping[str, DataFrame]) -> tuple[DataFrame, list[str]]:
        """Append a dimension's or the encounters' new ids as :meth:`append_new` does."""
        # Picking the first row of every encounter has placed the rows by their key.
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        placed = (
            table == "fact_encounters"
            and star.has_row_order(exports[STAR_SOURCE[table]])
            and self.bucket_count(table) == partitions
        )
        return self.append_new(table, self.build(table, exports), placed=placed)

    def store_quarantine(self, exports: Mapping[str, DataFrame]) -> DataFrame:
        """Write the source rows the star cannot use as they are to the ``quarantine`` table."""
        self.create()
        sources = {name: exports[name] for name in STAR_SOURCE.values()}
        target = self.table_name("quarantine")
        quality.quarantine_invalid_rows(sources).write.mode("overwrite").format("parquet").saveAsTable(target)
        return self.spark.table(target)

    def stored_counts(self) -> DataFrame:
        """``table_name, rows_stored`` for the nine star tables (one lazy job)."""
        counts = [
            self.table(t).agg(F.count(F.lit(1)).alias("rows_stored")).select(
                F.lit(t).alias("table_name"), "rows_stored"
            )
            for t in STAR_TABLES
        ]
        return reduce(DataFrame.unionByName, counts)

    # ------------------------------------------------------------ marts

    def mart(self, name: str, table: Callable[[str], DataFrame] | None = None) -> DataFrame:
        """A mart computed from the stored star, or from what ``table`` returns for each star table."""
        t = table or self.table
        if name == "hypertension_cohort_progression":
            return marts.hypertension_cohort_progression(
                t("dim_patients"), t("fact_diagnoses"), t("fact_lab_results"),
                t("fact_prescriptions"),
            )
        if name == "medication_allergy_safety_alerts":
            return marts.medication_allergy_safety_alerts(
                t("dim_patients"), t("fact_prescriptions"), t("fact_allergies")
            )
        if name == "provider_utilization_performance":
            return marts.provider_utilization_performance(t("dim_providers"), t("fact_encounters"))
        if name == "payer_claim_leakage":
            return marts.payer_claim_leakage(t("dim_payers"), t("fact_encounters"))
        raise KeyError(name)


__all__ = ["Warehouse", "MART_NAMES", "DIMENSIONS", "EVENT_FACTS", "EXPORTS", "view_name"]
