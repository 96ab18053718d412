"""Apply a night's exports to the stored warehouse.

Dimension and encounter rows are told apart by their ids.  Event exports have none, and equal events may all be real, so a
delivery is recognised by a digest of its content: the same rows in any order are the same delivery.  The digest is also
part of the event keys.  Events of a delivery never seen before can thus be appended without reading any stored key; only one
that an earlier run left unfinished is compared with what is stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.copies import content_digest
from carestar.plans.releases import mart_changes, publish_marts
from carestar.plans.warehouse import Warehouse
from carestar.schemas import EVENT_FACTS, EXPORT_COLUMNS, STAR_SOURCE, STAR_TABLES

STARTED, STORED = "started", "stored"


def deliver_events(wh: Warehouse, table: str, export: DataFrame) -> tuple[DataFrame, list[str]]:
    """Append an export to an event fact unless it was delivered before.

    Returns the rows appended and the names of the files that hold them.
    """
    content = content_digest(export, EXPORT_COLUMNS[STAR_SOURCE[table]])
    ledger = wh.table_name(f"{table}_deliveries")
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ledger} (content string, state string) "
        f"USING parquet LOCATION '{wh.root}/{wh.star_db}.db/{table}_deliveries'"
    )

    def note(state: str) -> None:
        one = wh.spark.range(0, 1, numPartitions=1)
        one.select(F.lit(content).alias("content"), F.lit(state).alias("state")).write.insertInto(ledger)

    states = {r.state for r in wh.spark.table(ledger).where(F.col("content") == content).distinct().collect()}
    if STORED in states:
        return wh.table(table).where(F.lit(False)), []
    if not states:
        note(STARTED)
    added = wh.append_export(table, export, content, unseen=not states)
    note(STORED)
    return added


def apply_exports(wh: Warehouse, exports: Mapping[str, DataFrame], concurrent_tables: int = 4) -> DataFrame:
    """Load one night's exports into the star and publish the four marts over it together.

    Stored ids keep their row, and rows without an id are left out.  Returns ``mart_name, rows, rows_new, rows_gone`` (see
    :func:`mart_changes`).  A run that stopped is completed by running it again.
    """
    wh.create()

    def load(table: str) -> tuple[DataFrame, list[str]]:
        if table in EVENT_FACTS:
            return deliver_events(wh, table, exports[STAR_SOURCE[table]])
        return wh.append_rows_with_ids(table, exports)

    with ThreadPoolExecutor(max_workers=concurrent_tables, thread_name_prefix="nightly-load") as pool:
        loads = dict(zip(STAR_TABLES, pool.map(load, STAR_TABLES), strict=True))
    release = publish_marts(wh, {table: rows for table, (rows, _) in loads.items()})
    return mart_changes(wh, release)
