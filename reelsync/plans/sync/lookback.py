"""Measure the late-arriving rows recovered, and the rows reread, by a sync's lookback window."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.times import from_micros
from reelsync.model import CATALOGUE_CHANGES, ENTITY_TABLES, FEEDS, Feed, TableSpec
from reelsync.operators.changes import is_changed_after
from reelsync.operators.documents import Catalogue
from reelsync.operators.groups import union_all
from reelsync.operators.mutations import get_table_changes, get_latest_changes
from reelsync.plans.sync.cycle import Sync
from reelsync.plans.sync.documents import open_indexes
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.inputs import read_input
from reelsync.sources.marks import WatermarkLog, Watermarks
from reelsync.sources.scratch import materialize, resolve_output_folder

PREVIOUS_SYNC = datetime(2025, 1, 4, tzinfo=UTC)
LOOKBACK = timedelta(hours=6)


def _get_watermarks_as_of(
    catalogue: Catalogue, changes: DataFrame, as_of: datetime
) -> Watermarks:
    """Return each feed's watermark at ``as_of``: the latest ``modified`` visible at that time."""
    committed_changes = changes.filter(F.col("committed_at") <= as_of)
    timestamps = union_all(
        df.selectExpr(f"'{spec.name}' AS table_name", "unix_micros(modified) AS micros")
        for spec in ENTITY_TABLES
        for df in (catalogue[spec.name], get_table_changes(committed_changes, spec))
    )
    max_micros_by_table = dict(timestamps.groupBy("table_name").max("micros").collect())
    return {
        feed.name: from_micros(max_micros_by_table.get(feed.table)) for feed in FEEDS
    }


def _apply_edits(snapshot: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the latest changes into a table snapshot, keeping ``committed_at`` on changed rows."""
    columns = [*spec.field_names, "modified"]
    latest_changes = get_latest_changes(changes, spec).select(*columns, "committed_at")
    unchanged = snapshot.select(*columns).join(latest_changes, "id", "left_anti")
    return materialize(latest_changes.unionByName(unchanged, allowMissingColumns=True))


def _build_feed_report(
    df: DataFrame, feed: Feed, watermark: datetime | None, lookback: timedelta
) -> DataFrame:
    old_watermark = F.lit(watermark).cast("timestamp")
    is_new = is_changed_after(watermark)
    is_read = is_changed_after(watermark and watermark - lookback)
    is_late = F.coalesce(
        F.col("unseen") & (F.col("modified") <= old_watermark), F.lit(False)
    )
    return df.agg(
        F.lit(feed.name).alias("feed"),
        old_watermark.alias("old_mark"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(is_read & is_late).alias("n_recovered"),
        F.count_if(is_read & ~is_new & ~is_late).alias("n_reread"),
        F.count_if(is_late & ~is_read).alias("n_missed"),
        F.greatest(F.max("modified"), old_watermark).alias("new_mark"),
    )


def sync_with_lookback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookback: timedelta = LOOKBACK,
    previous_sync: datetime = PREVIOUS_SYNC,
) -> DataFrame:
    """Sync logged changes starting ``lookback`` before the watermarks, and report recovered rows.

    Watermarks are taken as of ``previous_sync`` and never move backwards. A row is late if it was
    committed after that sync with ``modified`` at or before the watermark. Per feed, rows read are
    counted as new, recovered (late) or reread; late rows outside the lookback window are missed.
    """
    catalogue = read_catalogue(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    changes = read_input(spark, data_dir, CATALOGUE_CHANGES).filter(
        "op IN ('insert', 'update')"
    )
    old_watermarks = _get_watermarks_as_of(catalogue, changes, previous_sync)
    watermark_log = WatermarkLog(spark, folder)
    watermark_log.save(old_watermarks)
    updated_catalogue = catalogue | {
        spec.name: _apply_edits(catalogue[spec.name], changes, spec)
        for spec in ENTITY_TABLES
    }
    Sync(
        updated_catalogue,
        open_indexes(spark, folder),
        watermark_log,
        lookback=lookback,
        strict=False,
    ).run()
    is_unseen = F.col("committed_at") > previous_sync
    return union_all(
        _build_feed_report(
            updated_catalogue[feed.table].withColumn("unseen", is_unseen),
            feed,
            old_watermarks[feed.name],
            lookback,
        )
        for feed in FEEDS
    )
