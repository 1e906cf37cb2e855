"""Find distributionally similar terms from their co-occurrences within a context window.

A term's vector holds its positive pointwise mutual information with each context, hashed into a
fixed number of dimensions (Levy, Goldberg and Dagan, "Improving distributional similarity with
lessons learned from word embeddings", 2015). No term or context is pruned; low-frequency pairs are
discounted instead (Pantel and Lin, "Discovering word senses from text", 2002).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.model import FILM_WORK, STOP_WORDS
from reelsync.operators.analyzer import analyze_scan
from reelsync.operators.neighbours import nearest_neighbours
from reelsync.session import compute_num_tasks
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize
from reelsync.sources.table import publish

DIMENSIONS = 1024
# Raising context counts to this power keeps rare contexts from dominating a vector.
_CONTEXT_SMOOTHING = 0.75
_CONTEXT_OFFSETS = (-2, -1, 1, 2)
OCCURRENCES_PER_TASK = 250_000


def _count_cooccurrences(occurrences: DataFrame, n_partitions: int) -> DataFrame:
    """Count co-occurrences as ``(term, place, context, together)``, partitioned by context.

    Counts are pre-aggregated per block of texts, so a frequent pair shuffles one row per block.
    """
    text_window = Window.partitionBy("block", "id").orderBy("pos")
    context_terms = F.array(
        *(F.lead("term", offset).over(text_window) for offset in _CONTEXT_OFFSETS)
    )
    return (
        occurrences.selectExpr("*", f"pmod(hash(id), {n_partitions}) AS block")
        .repartitionById(n_partitions, "block")
        .withColumn("around", context_terms)
        .selectExpr("block", "term", "posexplode(around) AS (place, context)")
        .groupBy("block", "term", "place", "context")
        .count()
        .repartition(n_partitions, "context")
        .groupBy("term", "place", "context")
        .agg(F.expr("sum(count) AS together"))
    )


def build_term_vectors(occurrences: DataFrame) -> DataFrame:
    """Build a sparse vector ``(id, slots, weights)`` for each term with a positive-PMI context.

    Pairs of short words take many times their shuffle size in memory, so the partition count scales
    with the occurrence count. Skew is bounded: a term has at most four pairs per context term.
    """
    n_partitions = compute_num_tasks(
        occurrences.sparkSession, occurrences.count(), OCCURRENCES_PER_TASK
    )
    term_counts = occurrences.groupBy("term").count()
    vocabulary = materialize(
        term_counts.selectExpr("*", f"pow(count, {_CONTEXT_SMOOTHING}) AS smoothed")
    )
    context_probability = (
        F.col("smoothed") / vocabulary.selectExpr("sum(smoothed)").scalar()
    )
    contexts = vocabulary.select("term", "count", context_probability).toDF(
        "context", "seen", "share"
    )
    discount_sql = (
        "together / (together + 1) * least(count, seen) / (least(count, seen) + 1)"
    )
    pmi_scores = (
        _count_cooccurrences(occurrences, n_partitions)
        .join(contexts, "context")
        .repartition(n_partitions, "term")
        .join(vocabulary, "term")
        .selectExpr(
            "term",
            "place",
            "context",
            f"ln(together / count / share) * {discount_sql} AS pmi",
        )
        .filter("pmi > 0")
    )
    return (
        pmi_scores.groupBy(
            "term", F.expr(f"pmod(hash(place, context), {DIMENSIONS}) AS slot")
        )
        .agg(F.expr("sum(if(xxhash64(place, context) < 0, -pmi, pmi)) AS weight"))
        .groupBy("term")
        .agg(F.expr("collect_list(struct(slot, weight)) AS entries"))
        .selectExpr("term AS id", "entries.slot AS slots", "entries.weight AS weights")
    )


def related_terms(texts: DataFrame, stop_words: DataFrame, limit: int) -> DataFrame:
    """Return each term's nearest neighbours as ``(term, rank, related_term, similarity)``."""
    occurrences = materialize(analyze_scan(texts, stop_words).drop("token"))
    vectors = materialize(build_term_vectors(occurrences))
    neighbours = nearest_neighbours(vectors, DIMENSIONS, limit).filter("similarity > 0")
    return neighbours.selectExpr(
        "id AS term", "rank", "neighbour AS related_term", "similarity"
    )


def learn_related_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Write ``related_terms``: synonym candidates for each term in the film descriptions."""
    texts = read_input(spark, data_dir, FILM_WORK).selectExpr(
        "id", "description AS text"
    )
    related = related_terms(texts, read_input(spark, data_dir, STOP_WORDS), limit)
    return publish(related, out_dir, "related_terms")
