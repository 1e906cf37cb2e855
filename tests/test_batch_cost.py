"""Test that a small micro-batch's shuffle volume stays roughly constant as history grows."""

from functools import partial
from uuid import uuid4

import pytest

from reelsync.model import BULK_ACTIONS, CATALOGUE_CHANGES
from reelsync.operators.overlaps import generate_candidate_pairs
from reelsync.plans.bulk.load import BulkLoader
from reelsync.sources.catalogue import read_catalogue
from reelsync.sources.scratch import materialize
from reelsync.sources.table import Table
from reelsync.streaming.documents import DocumentUpdater
from reelsync.streaming.ingest import FAILING_DOCUMENTS, track_failures


def count_shuffle_records(spark, action):
    """Run ``action`` and count the shuffle records written, as reported by Spark's listener."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages in long sessions. They wrote nothing, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def _generate_rows(spark, layout, first, end, **values):
    columns = [
        f"CAST({values.get(c, 'NULL')} AS {dtype}) AS {c}"
        for c, dtype in layout.columns.items()
    ]
    return spark.range(first, end).selectExpr(*columns)


def _generate_changes(spark, first, end):
    table_name_expr = "elt(int(id % 4) + 1, 'film_work', 'person', 'person_film_work', 'genre_film_work')"
    values = {
        "title": "id",
        "full_name": "id",
        "film_work_id": "id - id % 4",
        "person_id": "id - 1",
    }
    keys = {
        "change_id": "id",
        "table_name": table_name_expr,
        "op": "'insert'",
        "row_id": "id",
    }
    return _generate_rows(
        spark, CATALOGUE_CHANGES, first, end, role="'actor'", **keys, **values
    )


def _measure_document_batch(spark, data_dir, folder, history):
    updater = DocumentUpdater(spark, read_catalogue(spark, data_dir), folder, folder)
    for first in (0, history // 2):
        updater.applied.record(_generate_changes(spark, first, first + history // 4))
        updater.applied.record(
            _generate_changes(spark, first + history // 4, first + history // 2)
        )
    name_change_df = (
        _generate_changes(spark, 1, 2)
        .replace(1, history, "change_id")
        .replace("1", "Ann", "full_name")
    )
    shuffle_records = count_shuffle_records(
        spark, partial(updater.apply, materialize(name_change_df))
    )
    assert updater.indexes["movies"].read().select("id", "actors_names").collect() == [
        ("0", ["Ann"])
    ]
    return shuffle_records


def _measure_bulk_batch(spark, data_dir, folder, history):
    loader = BulkLoader(spark, folder)
    failures_table = Table(spark, folder, FAILING_DOCUMENTS)
    values = {
        "index_name": "'persons'",
        "doc_id": "id",
        "body": "if(id % 2 = 0, NULL, '{}')",
    }
    generate_actions = partial(
        _generate_rows, spark, BULK_ACTIONS, action_no="id", **values
    )
    for first in (0, history // 2):
        loader.load(generate_actions(first, first + history // 2))
    batch_df = materialize(generate_actions(history, history + 2))

    def load_batch():
        loader.load(batch_df)
        track_failures(failures_table, loader.handled.read(), batch_df, "last")

    shuffle_records = count_shuffle_records(spark, load_batch)
    assert [row.failed_action for row in failures_table.read().collect()] == [history]
    return shuffle_records


@pytest.mark.parametrize("batch_cost", [_measure_document_batch, _measure_bulk_batch])
def test_history_is_not_shuffled(spark, empty_dir, out_dir, settings, batch_cost):
    settings({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    short_history_cost, long_history_cost = (
        batch_cost(spark, empty_dir, f"{out_dir}/{n}", n) for n in (1000, 400_000)
    )
    assert 0 < long_history_cost <= short_history_cost + 20 < 300


def test_candidate_pairs_are_not_skewed_when_films_share_two_people(
    spark, as_on_a_cluster
):
    member_expr = "explode(array('a', 'b', concat('own', id))) AS member"
    memberships_df = spark.range(600).selectExpr(
        "string(id) AS team", "3L AS size", member_expr
    )
    partition_ids_df = generate_candidate_pairs(memberships_df).selectExpr(
        "spark_partition_id() AS task"
    )
    counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(counts) == 600 * 599 // 2 and max(counts) < sum(counts) / 4
