"""Incrementally update the title term dictionary from the change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import CATALOGUE_CHANGES, FILM_WORK, STOP_WORDS, TableSchema
from reelsync.operators.analyzer import analyze, count_terms
from reelsync.operators.mutations import apply_changes, get_table_changes
from reelsync.operators.validation import filter_by_tables
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize, resolve_output_folder
from reelsync.sources.table import Table
from reelsync.streaming.applied import AppliedChanges
from reelsync.streaming.runner import AVAILABLE_NOW, TriggerConfig

TITLE_TERMS = TableSchema(
    name="title_terms",
    columns={"term": "string", "doc_freq": "bigint", "total_freq": "bigint"},
    key=("term",),
)


class TitleTermDictionary:
    """Term frequencies of current titles, updated by adding new titles and retracting old ones."""

    def __init__(
        self, films: DataFrame, stop_words: DataFrame, folder: str, state: str
    ):
        self.films = films
        self.stop_words = stop_words
        self.table = Table(films.sparkSession, folder, TITLE_TERMS)
        self.applied = AppliedChanges(films.sparkSession, state)

    def load_if_new(self) -> None:
        """Initialize the dictionary from the existing titles, unless it was already written."""
        if self.table.is_new():
            self.table.replace(
                self._frequencies(self.films.selectExpr("id", "title", "1 AS sign"))
            )

    def apply(self, changes: DataFrame, tag: str) -> None:
        """Apply a batch of changes, using ``tag`` to avoid double-counting on replay."""
        new_changes = self.applied.news_in(filter_by_tables(changes, [FILM_WORK]))
        if new_changes.isEmpty():
            return
        film_changes = get_table_changes(new_changes, FILM_WORK)
        snapshot = {FILM_WORK.name: self.films.join(film_changes, "id", "left_semi")}
        retracted = apply_changes(
            snapshot, self.applied.read(new_changes), [FILM_WORK]
        )[FILM_WORK.name]
        titles = retracted.selectExpr("id", "title", "-1 AS sign").union(
            film_changes.filter("op <> 'delete'").selectExpr("id", "title", "1")
        )
        deltas = materialize(
            self._frequencies(titles).filter("doc_freq <> 0 OR total_freq <> 0")
        )
        updated = (
            deltas.union(self.table.read(matching=deltas.selectExpr("term")))
            .groupBy("term")
            .agg(
                F.expr("sum(doc_freq) AS doc_freq"),
                F.expr("sum(total_freq) AS total_freq"),
            )
        )
        self.table.upsert(
            updated.filter("doc_freq > 0"), updated.filter("doc_freq = 0"), tag
        )
        self.applied.record(new_changes)

    def _frequencies(self, titles: DataFrame) -> DataFrame:
        counts = count_terms(
            analyze(titles.withColumnRenamed("title", "text"), self.stop_words)
        )
        return counts.groupBy("term").agg(
            F.expr("sum(sign) AS doc_freq"), F.expr("sum(sign * tf) AS total_freq")
        )


def stream_term_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``title_terms`` as films are inserted, retitled and deleted, and return it."""
    folder = resolve_output_folder(spark, out_dir)
    state_dir = f"{folder}/state/title_terms"
    films, stop_words = (
        read_input(spark, data_dir, table) for table in (FILM_WORK, STOP_WORDS)
    )
    dictionary = TitleTermDictionary(films, stop_words, folder, state_dir)
    dictionary.load_if_new()
    changes = filter_by_tables(
        trigger.read(spark, data_dir, CATALOGUE_CHANGES), [FILM_WORK]
    )
    trigger.run(changes, dictionary.apply, f"{state_dir}/checkpoint")
    return dictionary.table.read()
