"""Load documents from client bulk actions into indexes with strict mappings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.columns import once
from reelsync.model import BULK_ACTIONS, INDEXES, IndexSpec, TableSchema
from reelsync.operators.groups import skew_join
from reelsync.operators.mappings import with_rejection_reason
from reelsync.plans.sync.documents import open_indexes
from reelsync.session import run_concurrently
from reelsync.sources.inputs import read_input, repartition_if_small
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table, publish

logger = logging.getLogger(__name__)

DOCUMENT_BODIES = TableSchema(
    name="document_bodies",
    columns={
        "index_name": "string",
        "doc_id": "string",
        "action_no": "bigint",
        "body": "string",
        "version": "bigint",
    },
    key=("index_name", "doc_id"),
)
DEAD_LETTERS = TableSchema(
    name="dead_letters",
    columns={
        **BULK_ACTIONS.columns,
        "refusal": "string",
        "undeclared": "array<string>",
    },
    key=("action_no",),
)
PROCESSED_ACTIONS = TableSchema(
    name="handled_actions",
    columns={
        "action_no": "bigint",
        "index_name": "string",
        "doc_id": "string",
        "refusal": "string",
    },
    key=("action_no",),
)


def parse_documents(bodies: DataFrame, index: IndexSpec) -> DataFrame:
    """Parse one index's JSON bodies into typed documents. Values of the wrong type become null."""
    parsed_df = bodies.filter(F.col("index_name") == index.name).select(
        F.from_json("body", index.ddl)
        .withField("id", F.col("doc_id"))
        .alias("document")
    )
    return parsed_df.select(once(F.col("document")).alias("document")).select(
        "document.*"
    )


class BulkLoader:
    """Loads actions into the three document tables, sending rejected ones to a dead-letter table.

    ``document_bodies`` stores each raw document with its version. ``handled_actions`` is written
    last and makes a load idempotent: actions recorded there are skipped, and all earlier writes in
    the load produce the same result when retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.indexes = open_indexes(spark, folder)
        self.bodies = Table(spark, folder, DOCUMENT_BODIES)
        self.dead_letters = Table(spark, folder, DEAD_LETTERS)
        self.handled = Table(spark, folder, PROCESSED_ACTIONS)

    def load(self, actions: DataFrame) -> None:
        """Apply ``actions``, which may contain duplicates or be older than the stored documents."""
        processed_actions = self.handled.read(matching=actions.selectExpr("action_no"))
        new_actions = materialize(
            with_rejection_reason(
                repartition_if_small(actions).join(
                    processed_actions, "action_no", "left_anti"
                )
            )
        )
        # Deduplicate only where needed, to avoid an extra shuffle of document bodies.
        validation_results = new_actions.selectExpr(
            *PROCESSED_ACTIONS.columns
        ).distinct()
        counts = dict(
            validation_results.groupBy(F.expr("nvl2(refusal, NULL, index_name)"))
            .count()
            .collect()
        )
        num_failed, writes = counts.pop(None, 0), []
        if counts:
            latest_bodies = materialize(
                self._newest_bodies(new_actions, validation_results)
            )
            writes = [partial(self.bodies.upsert, latest_bodies)] + [
                partial(
                    self.indexes[index.name].upsert,
                    parse_documents(latest_bodies, index),
                )
                for index in INDEXES
                if index.name in counts
            ]
        if num_failed:
            rejected_actions = new_actions.filter("refusal IS NOT NULL").dropDuplicates(
                ["action_no"]
            )
            writes.append(partial(self.dead_letters.insert_absent, rejected_actions))
        if writes:
            run_concurrently(self.spark, writes)
            self.handled.append(validation_results)
        logger.info(
            "Bulk load: %d actions written, %d failed", sum(counts.values()), num_failed
        )

    def _newest_bodies(
        self, new_actions: DataFrame, validation_results: DataFrame
    ) -> DataFrame:
        """Return the latest stored or new body per document, versioned by accepted action count."""
        key_cols = list(DOCUMENT_BODIES.key)
        accepted_actions = new_actions.filter("refusal IS NULL")
        affected_keys = accepted_actions.selectExpr(*key_cols).distinct()
        previous_actions = skew_join(
            self.handled.read(), affected_keys, key_cols, "left_semi"
        )
        bodies = accepted_actions.unionByName(
            self.bodies.read(affected_keys), allowMissingColumns=True
        )
        versions = validation_results.unionByName(previous_actions).filter(
            "refusal IS NULL"
        )
        return (
            bodies.selectExpr(*key_cols, "action_no", "body", "0 AS counts")
            .union(versions.selectExpr(*key_cols, "NULL", "NULL", "1"))
            .groupBy(*key_cols)
            .agg(
                F.expr("max(action_no) AS action_no"),
                F.expr("max_by(body, action_no) AS body"),
                F.expr("sum(counts) AS version"),
            )
        )


def count_outcomes(processed_actions: DataFrame) -> DataFrame:
    """Count deduplicated, validated actions and their documents per index and outcome.

    Exactly one accepted action creates each document, so no sorting is needed.
    """
    counts_per_document = processed_actions.groupBy(
        "index_name", "doc_id", "refusal"
    ).count()
    outcomes = counts_per_document.selectExpr(
        "index_name",
        "doc_id",
        """explode(if(refusal IS NULL, map('created', 1L, 'updated', count - 1),
                      map(refusal, count))) AS (outcome, n)""",
    )
    return (
        outcomes.filter("n > 0")
        .groupBy("index_name", "outcome")
        .agg(F.expr("sum(n) AS actions"), F.expr("count(doc_id) AS documents"))
    )


def upsert_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the bulk actions into the three indexes and return all stored documents.

    The latest accepted action replaces the entire document; ``version`` counts accepted actions.
    Rejected actions go to ``dead_letters``, and accepted and rejected counts to ``load_report``.
    """
    folder = resolve_output_folder(spark, out_dir)
    loader = BulkLoader(spark, folder)
    loader.load(read_input(spark, data_dir, BULK_ACTIONS))
    publish(count_outcomes(loader.handled.read()), folder, "load_report")
    return loader.bodies.read()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creates, updates and failures (by reason) that a load would produce per index."""
    validated_actions = with_rejection_reason(read_input(spark, data_dir, BULK_ACTIONS))
    return count_outcomes(
        validated_actions.selectExpr(*PROCESSED_ACTIONS.columns).distinct()
    )
