"""String similarity joins that find every match using equi-joins instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.operators.groups import skew_join


def prefix_join(
    texts: DataFrame, text_col: str, prefixes: DataFrame, prefix_col: str
) -> DataFrame:
    """Join each row of ``texts`` to the non-empty ``prefixes`` that its text starts with.

    Each text yields one join key per distinct length of the prefixes sharing its first character.
    """
    prefix_lengths = prefixes.selectExpr(
        f"left({prefix_col}, 1) AS _initial", f"length({prefix_col}) AS _length"
    )
    texts_with_initial = texts.selectExpr("*", f"left({text_col}, 1) AS _initial")
    candidates = (
        skew_join(texts_with_initial, prefix_lengths.distinct(), "_initial")
        .filter(f"_length BETWEEN 1 AND length({text_col})")
        .selectExpr(*texts.columns, f"left({text_col}, _length) AS {prefix_col}")
    )
    return skew_join(candidates, prefixes, prefix_col)


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    words: DataFrame,
    word_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs with their Levenshtein ``distance``, up to ``max_distance``.

    Each word is split into ``max_distance + 1`` segments, so at least one is unedited and shifted
    by a bounded offset (Li et al., "Pass-Join", 2011). Each probe emits every substring that could
    match a segment. ``words`` should be the larger side.
    """
    num_segments = max_distance + 1
    join_keys = ["_length", "_piece", "_text"]

    def with_segments(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, {max_distance})) AS _piece"
        ).selectExpr(
            "*",
            f"int(_piece * _length DIV {num_segments}) AS _start",
            f"int((_piece + 1) * _length DIV {num_segments}) AS _end",
        )

    word_segments = with_segments(
        words.selectExpr("*", f"length({word_col}) AS _length")
    ).selectExpr(
        *words.columns,
        "_length",
        "_piece",
        f"substr({word_col}, _start + 1, _end - _start) AS _text",
    )
    lengths_sql = f"sequence(length({probe_col}) - {max_distance}, length({probe_col}) + {max_distance})"
    probe_segments = (
        with_segments(probes.selectExpr("*", f"explode({lengths_sql}) AS _length"))
        .selectExpr("*", "explode(sequence(-_piece, _piece)) AS _shift")
        .filter(
            f"abs(length({probe_col}) - _length - _shift) <= {max_distance} - _piece"
        )
        .filter("_length >= 0 AND _start + _shift >= 0")
        .selectExpr(
            *probes.columns,
            "_length",
            "_piece",
            f"substr({probe_col}, _start + _shift + 1, _end - _start) AS _text",
        )
    )
    return (
        skew_join(word_segments, probe_segments, join_keys)
        .drop(*join_keys)
        .withColumn("distance", F.levenshtein(probe_col, word_col, max_distance))
        .filter("distance >= 0")
        .distinct()
    )


def find_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting ``(id, text)`` rows with distinct texts one edit apart.

    Two such texts become equal when a character is deleted from one of them, or from both at the
    same position. Texts matching on a deletion variant link to one representative, not pairwise.
    Each variant group is bounded by text length times alphabet size, regardless of the row count.
    """
    # Position 0 is the unmodified text. Hash the variants to limit shuffle size for long texts.
    variant_sql = (
        "if(place = 0, text, concat(left(text, place - 1), substr(text, place + 1)))"
    )
    variants = texts.selectExpr(
        "*", "explode(sequence(0, length(text))) AS place"
    ).selectExpr("id", "place", f"unhex(md5({variant_sql})) AS variant")
    return variants.selectExpr(
        "id AS a",
        """coalesce(min(if(place = 0, id, NULL)) OVER (PARTITION BY variant ORDER BY place),
                    min(id) OVER (PARTITION BY variant ORDER BY place RANGE CURRENT ROW)) AS b""",
    ).filter("a <> b")
