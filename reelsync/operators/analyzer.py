"""Text analyzer for English and Russian.

Every step is a narrow transformation, so analysis needs no shuffle and frequent words cause no
skew. Each operator reads a ``text`` or ``token`` column and passes all other columns through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.functions.columns import once
from reelsync.functions.stemming import porter_stem, russian_stem
from reelsync.functions.text import strip_possessive, words
from reelsync.session import compute_num_tasks
from reelsync.sources.inputs import repartition_if_small

FILM_TEXT_FIELDS = ("title", "description")
# Exploding text into one row per token increases its size about 20x.
TEXT_BYTES_PER_TASK = 4 << 20


def unpivot_text_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Unpivot ``fields`` into one ``(*keep, field, text)`` row per non-null value."""
    stack_args = ", ".join(f"'{name}', {name}" for name in fields)
    unpivoted = df.selectExpr(
        *keep, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    )
    return unpivoted.filter("text IS NOT NULL")


def get_film_texts(films: DataFrame) -> DataFrame:
    """Return one ``(id, field, text)`` row per non-null film title and description."""
    return unpivot_text_fields(films, FILM_TEXT_FIELDS)


def tokenize(texts: DataFrame, tokenizer: Callable[[str], Column] = words) -> DataFrame:
    """Explode ``text`` into one row per word, with a 0-based ``pos`` and lowercase ``token``."""
    other_columns = [column for column in texts.columns if column != "text"]
    exploded = texts.select(*other_columns, F.posexplode(tokenizer("text")))
    return exploded.selectExpr(
        *other_columns, "pos", "explode(array(lower(col))) AS token"
    )


def drop_stop_words(
    df: DataFrame, stop_words: DataFrame, lang: str | None = None, column: str = "token"
) -> DataFrame:
    """Drop rows whose ``column`` is a stop word in ``lang`` (any language by default)."""
    stop_list = stop_words.filter(F.col("lang") == lang) if lang else stop_words
    return df.join(
        stop_list.selectExpr("word AS _stop"), F.expr(f"{column} = _stop"), "left_anti"
    )


def english_form(token: Column) -> Column:
    """Apply Porter stemming, then strip possessives. This order maps ``pilot's`` to ``pilot'``."""
    return strip_possessive(porter_stem(token))


def analyze(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace ``text`` with ``pos``, ``token`` and ``term``. Stop words leave gaps in ``pos``.

    There is no language detection: all tokens go through the English, then the Russian filters.
    """
    tokens = drop_stop_words(tokenize(texts), stop_words, "en")
    tokens = tokens.withColumn("english", once(english_form(F.col("token"))))
    tokens = drop_stop_words(tokens, stop_words, "ru", "english")
    return tokens.withColumn("term", once(russian_stem(F.col("english")))).drop(
        "english"
    )


def analyze_scan(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Run :func:`analyze` on a file scan, repartitioning small inputs to use all cores."""
    return analyze(repartition_if_small(texts), stop_words)


def estimate_analysis_partitions(texts: DataFrame) -> int:
    """Estimate how many partitions ``texts`` needs for each task's tokens to fit in memory."""
    (total_bytes,) = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()
    return compute_num_tasks(texts.sparkSession, total_bytes, TEXT_BYTES_PER_TASK)


def analyze_by_id(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Run :func:`analyze` after repartitioning by ``id`` into partitions of bounded size.

    Shuffles the texts rather than their tokens; grouping the result by ``id`` needs no new shuffle.
    """
    return analyze(
        texts.repartition(estimate_analysis_partitions(texts), "id"), stop_words
    )


def count_terms(occurrences: DataFrame) -> DataFrame:
    """Compute term frequency ``tf``, grouping by all columns except ``pos`` and ``token``."""
    group_columns = [
        column for column in occurrences.columns if column not in ("pos", "token")
    ]
    return occurrences.groupBy(*group_columns).agg(F.expr("count(*) AS tf"))
