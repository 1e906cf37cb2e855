"""Streaming ingestion of source person records and bulk actions."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import BULK_ACTIONS, LEGACY_ROWS, PERSON, TableSchema
from reelsync.operators.constraints import absent_rows, admit, with_outcomes
from reelsync.operators.groups import skew_join, with_group_totals
from reelsync.operators.mutations import prepare_insert_rows
from reelsync.operators.validation import conform, filter_by_tables, get_valid_rows
from reelsync.plans.bulk.load import BulkLoader
from reelsync.plans.migration.load import QUARANTINE
from reelsync.session import run_concurrently
from reelsync.sources.inputs import input_path
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table
from reelsync.streaming.runner import AVAILABLE_NOW, TriggerConfig

INSERTED_PERSONS = TableSchema(
    name="inserted_persons",
    columns={"id": "string", "full_name": "string", "row_no": "bigint"},
)
FAILING_DOCUMENTS = TableSchema(
    name="failing_documents",
    columns={
        "index_name": "string",
        "doc_id": "string",
        "failed_action": "bigint",
        "served_action": "bigint",
        "n_failures": "bigint",
    },
    key=("index_name", "doc_id"),
)


class PersonIngestor:
    """Inserts new persons, deduplicated by ID and name. Batches must arrive in ``row_no`` order.

    The person table is written last to keep replays idempotent: a replay before that write finds
    the same new persons, and a replay after it finds none.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: str | None = None):
        self.spark = spark
        self.persons = Table(spark, folder, PERSON, seed)
        self.inserted = Table(spark, folder, INSERTED_PERSONS)
        self.quarantine = Table(spark, folder, QUARANTINE)

    def apply(self, rows: DataFrame) -> None:
        """Insert new persons from the source ``rows``; quarantine invalid and conflicting rows."""
        parsed = materialize(conform(rows, [PERSON]).drop("raw"))
        valid = get_valid_rows(parsed, PERSON)
        existing = self.persons.read()

        def filter_by_batch_keys(df: DataFrame, join_key: str) -> DataFrame:
            return df.join(valid.selectExpr(join_key).distinct(), join_key, "left_semi")

        # Only the first row per ID counts, even if it had a name conflict in an earlier batch.
        conflicts = self.quarantine.read().filter(
            "table_name = 'person' AND outcome = 'clash'"
        )
        seen_ids = existing.selectExpr("id").union(conflicts.selectExpr("id"))
        new_rows = absent_rows(valid, filter_by_batch_keys(seen_ids, "id"), ["id"])
        name_matches = filter_by_batch_keys(existing, "full_name")
        outcomes = materialize(admit(new_rows, PERSON, {PERSON.name: name_matches}))
        accepted = outcomes.filter("outcome = 'inserted'")
        rejected = with_outcomes(parsed, [outcomes]).filter("size(faults) > 0")
        run_concurrently(
            self.spark,
            [
                partial(self.quarantine.insert_absent, rejected),
                partial(self.inserted.insert_absent, accepted),
            ],
        )
        if not accepted.isEmpty():
            self.persons.append(
                prepare_insert_rows(accepted, PERSON, datetime.now(UTC))
            )


def stream_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream new source persons into ``person``, and return all persons inserted so far."""
    folder = resolve_output_folder(spark, out_dir)
    ingestor = PersonIngestor(spark, folder, input_path(data_dir, PERSON))
    rows = filter_by_tables(trigger.read(spark, data_dir, LEGACY_ROWS), [PERSON])
    trigger.run(
        rows,
        lambda batch, _: ingestor.apply(batch),
        f"{folder}/state/persons/checkpoint",
    )
    return ingestor.inserted.read()


def track_failures(
    failures_table: Table, action_log: DataFrame, actions: DataFrame, tag: str
) -> None:
    """Recompute the ``failures_table`` entries for the documents referenced by ``actions``."""
    key_cols = list(FAILING_DOCUMENTS.key)
    batch_keys = actions.selectExpr(*key_cols).dropna().distinct()
    rejected = skew_join(
        action_log.filter("refusal IS NOT NULL"), batch_keys, key_cols, "left_semi"
    )
    rejected_keys = materialize(rejected.selectExpr(*key_cols).distinct())
    history = with_group_totals(
        skew_join(action_log, rejected_keys, key_cols, "left_semi"),
        key_cols,
        "action_no",
        F.expr("max(action_no) FILTER (WHERE refusal IS NULL) AS served_action"),
    )
    failures = materialize(
        history.filter("served_action IS NULL OR action_no > served_action")
        .groupBy(*key_cols, "served_action")
        .agg(
            F.expr("max(action_no) AS failed_action"), F.expr("count(*) AS n_failures")
        )
    )
    failures_table.upsert(
        failures, rejected_keys.join(failures, key_cols, "left_anti"), tag
    )


def stream_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load bulk actions as they arrive, and return the documents whose latest action was rejected.

    ``served_action`` is the version that the index still serves, if any, and ``n_failures`` counts
    the rejections since that version.
    """
    folder = resolve_output_folder(spark, out_dir)
    loader = BulkLoader(spark, folder)
    failures_table = Table(spark, folder, FAILING_DOCUMENTS)

    def load_batch(batch: DataFrame, tag: str) -> None:
        loader.load(batch)
        track_failures(failures_table, loader.handled.read(), batch, tag)

    trigger.run(
        trigger.read(spark, data_dir, BULK_ACTIONS),
        load_batch,
        f"{folder}/state/bulk/checkpoint",
    )
    return failures_table.read()
