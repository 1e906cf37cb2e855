"""Deduplicate runs of lines using a suffix array over line ids. Runs entirely in the JVM.

Each document is represented by the ids of its non-blank lines. A unique line cannot be part of a
repeated run, so unique lines split the sequence into *segments*, and only the segments' suffixes
are sorted. Identical segments have identical suffixes, so only the first occurrence is indexed.
Blank lines have no id and are removed only when they fall inside a run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsync.operators.groups import skew_join, union_all
from reelsync.operators.ordering import partition_by_range, with_preceding_aggregate
from reelsync.sources.scratch import materialize

MIN_LINES = 1
LONG_LINE_WORDS = 50

_SPLIT_LINES_SQL = r"split(text, '\n', -1)"
_TRIMMED_LINE_SQL = r"btrim(line, ' \t\r')"
_IS_LONG_LINE_SQL = "line % 2 = 1"


def _line_order_window() -> Window:
    return Window.partitionBy("doc").orderBy("pos")


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc``, a composite key of document id and text hash that sorts by id first."""
    doc_key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    return docs.select(
        doc_key.alias("doc"), F.col("text").cast("string"), F.struct("*").alias("row")
    )


def _build_segments(docs: DataFrame, min_lines: int, long_line_words: int) -> DataFrame:
    """Return ``(doc, start, lines)`` for each segment that could contain a repeated run.

    ``lines`` lists the line ids from position ``start`` onward. Ids are assigned per 128-bit line
    digest, and long lines get odd ids.
    """
    if min(min_lines, long_line_words) < 1:
        raise ValueError("min_lines and long_line_words must be positive")
    non_blank_sql = f"filter(transform({_SPLIT_LINES_SQL}, line -> {_TRIMMED_LINE_SQL}), line -> line <> '')"
    is_long_sql = rf"size(split(x, '[ \t]+', {long_line_words})) = {long_line_words}"
    digest_sql = (
        f"struct(xxhash64(x) AS high, xxhash64(1, x) AS low, {is_long_sql} AS is_long)"
    )
    lines = materialize(
        _with_doc_key(docs)
        .selectExpr(
            "doc",
            f"posexplode(transform({non_blank_sql}, x -> {digest_sql})) AS (pos, digest)",
        )
        .select("doc", "pos", "digest.*")
    )
    duplicate_digests = (
        lines.groupBy("high", "low", "is_long").count().filter("count > 1")
    )
    line_id_sql = "2 * monotonically_increasing_id() + int(is_long) AS line"
    line_ids = materialize(duplicate_digests.selectExpr("high", "low", line_id_sql))
    ordered_ids = F.expr("sort_array(collect_list(struct(pos, line))).line")
    return materialize(
        skew_join(lines, line_ids, ["high", "low"])
        .select("doc", "pos", "line")
        .distinct()
        .withColumn("stretch", F.col("pos") - F.row_number().over(_line_order_window()))
        .groupBy("doc", "stretch")
        .agg(F.min("pos").alias("start"), ordered_ids.alias("lines"))
        .filter(
            f"size(lines) >= {min_lines} OR exists(lines, line -> {_IS_LONG_LINE_SQL})"
        )
        .drop("stretch")
    )


def _explode_distinct_segments(segments: DataFrame) -> DataFrame:
    """Explode the first occurrence of each segment into ``(doc, start, pos, line, remaining)``.

    ``remaining`` is the number of lines from ``pos`` to the end of the segment.
    """
    deduped = segments.groupBy("lines").agg(
        F.min(F.struct("doc", "start")).alias("first")
    )
    lines = deduped.selectExpr(
        "first.*", "size(lines) AS size", "posexplode(lines) AS (step, line)"
    )
    return materialize(
        lines.selectExpr(
            "doc", "start", "start + step AS pos", "line", "size - step AS remaining"
        )
    )


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign an ascending ``rank`` to each distinct ``(head, tail)`` and flag duplicates as ``tied``.

    The ranks depend on sampled range partition boundaries, so the result must be read only once.
    """
    sorted_pairs = pairs.groupBy("head", "tail").count().orderBy("head", "tail")
    return sorted_pairs.selectExpr(
        "head", "tail", "monotonically_increasing_id() AS rank", "count > 1 AS tied"
    )


def _with_suffix_keys(lines: DataFrame) -> DataFrame:
    """Add ``key``, an array sort key for each suffix, computed by prefix doubling.

    Each pass pairs the ranks of adjacent runs of ``span`` lines and ranks the pairs. The key holds
    the first line's id followed by the ranks of the next 1, 2, 4, ... lines. A segment is finished
    once each of its keys is unique or covers its whole suffix, so the number of passes depends on
    the longest run shared by distinct segments rather than on the longest document.
    """
    suffixes = lines.selectExpr(
        "*", "array(line) AS key", "line AS rank", "true AS tied"
    )
    finished, span = [], 1
    while True:
        next_rank = F.lead(F.struct("rank", "tied"), span).over(_line_order_window())
        is_unresolved = F.expr(f"remaining > {2 * span} AND tied AND ahead.tied")
        paired = materialize(
            suffixes.withColumn("ahead", F.when(F.col("remaining") > span, next_rank))
            .withColumn(
                "open", F.max(is_unresolved).over(Window.partitionBy("doc", "start"))
            )
            .selectExpr(
                *lines.columns,
                "if(ahead IS NULL, key, array_append(key, ahead.rank)) AS key",
                "rank AS head",
                "coalesce(ahead.rank, -1) AS tail",
                "open",
            )
        )
        finished.append(paired.filter("NOT open"))
        unfinished = paired.filter("open")
        if unfinished.isEmpty():
            return union_all(finished).drop("start", "head", "tail", "open")
        suffixes = skew_join(unfinished, _rank_pairs(unfinished), ["head", "tail"])
        span = 2 * span


def _with_lcp(suffix_array: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``lcp``, the length in lines of the longest common prefix with the previous suffix.

    The keys of adjacent suffixes bound their first mismatch between two powers of two, so only
    those lines are compared. Suffixes that are still adjacent after advancing one line end their
    match at the same line, so only the last pair in such a chain is compared.
    """
    suffix = F.struct("_serial", "doc", "pos", "remaining", "key")
    shifted_pair = F.struct(
        F.col("pos") + 1, F.col("other.doc"), F.col("other.pos") + 1
    )
    next_pair = F.lead(F.struct("pos", "other.doc", "other.pos")).over(
        _line_order_window()
    )
    mismatch_idx_sql = (
        "array_position(zip_with(key, other.key, (a, b) -> a <=> b), false) - 1"
    )
    pairs = materialize(
        with_preceding_aggregate(suffix_array, ["line"], "other", F.max, suffix)
        .withColumn("chained", F.coalesce(next_pair == shifted_pair, F.lit(False)))
        .withColumn(
            "reach", F.expr(f"shiftleft(1L, int(nullif({mismatch_idx_sql}, -1)))")
        )
        .withColumn("low", F.expr("least(reach DIV 2, remaining, other.remaining)"))
        .withColumn("high", F.expr("least(reach - 1, remaining, other.remaining)"))
        .withColumn("other", F.col("other").dropFields("_serial", "remaining", "key"))
        .drop("key", "reach")
    )
    comparisons = pairs.filter(
        "other IS NOT NULL AND NOT chained AND low < high"
    ).selectExpr("doc", "pos", "other", "explode(sequence(low, high - 1)) AS step")
    for prefix, alias in (("", "ours"), ("other.", "theirs")):
        probes = comparisons.selectExpr(
            "*", f"{prefix}doc AS at_doc", f"int({prefix}pos + step) AS at_pos"
        )
        line_ids = lines.selectExpr(
            "doc AS at_doc", "pos AS at_pos", f"line AS {alias}"
        )
        comparisons = probes.join(line_ids, ["at_doc", "at_pos"]).drop(
            "at_doc", "at_pos"
        )
    first_mismatches = (
        comparisons.filter("ours <> theirs")
        .groupBy("doc", "pos")
        .agg(F.min("step").alias("step"))
    )
    unchained_end = F.expr(
        "CASE WHEN other IS NULL THEN pos WHEN NOT chained THEN pos + coalesce(step, high) END"
    )
    end = F.last(unchained_end, ignorenulls=True).over(
        Window.partitionBy("doc").orderBy(F.desc("pos"))
    )
    return pairs.join(first_mismatches, ["doc", "pos"], "left").select(
        "_range",
        "_serial",
        "doc",
        "pos",
        "line",
        (end - F.col("pos")).cast("int").alias("lcp"),
    )


def _build_suffix_array(lines: DataFrame) -> DataFrame:
    suffix_array = partition_by_range(
        _with_suffix_keys(lines), ["line"], ["key", "doc", "pos"]
    )
    return materialize(_with_lcp(suffix_array, lines))


def build_line_suffix_array(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_words: int = LONG_LINE_WORDS
) -> DataFrame:
    """Return the suffixes ``(doc, pos)`` of distinct segments, with their first ``line`` and ``lcp``.

    ``_serial`` increases in suffix order, and ``_range`` splits it into partitions of similar size.
    """
    return _build_suffix_array(
        _explode_distinct_segments(_build_segments(docs, min_lines, long_line_words))
    )


def _find_duplicate_runs(suffix_array: DataFrame, min_lines: int) -> DataFrame:
    """Return ``(doc, pos, end)`` for suffixes whose first ``min_lines`` lines also occur earlier.

    Adjacent suffixes that share at least ``min_lines`` lines form an LCP interval. Its minimum LCP
    is the length of a run that all its suffixes start with, and all but the earliest are duplicates.
    """
    interval_start = F.when(F.col("lcp") < min_lines, F.col("_serial"))
    suffixes = with_preceding_aggregate(
        suffix_array, ["line"], "opened", F.max, interval_start
    ).select("doc", "pos", "lcp", F.coalesce(interval_start, "opened").alias("opened"))
    intervals = suffixes.groupBy("opened").agg(
        F.min(F.struct("doc", "pos")).alias("earliest"),
        F.min(F.when(F.col("lcp") >= min_lines, F.col("lcp"))).alias("length"),
    )
    return (
        skew_join(suffixes, intervals.filter("length IS NOT NULL"), "opened")
        .filter("struct(doc, pos) <> earliest")
        .selectExpr("doc", "pos", "pos + length AS end")
    )


def _find_duplicate_long_lines(suffix_array: DataFrame) -> DataFrame:
    """Return ``(doc, pos, end)`` for all but the earliest suffix starting with each long line."""
    long_lines = suffix_array.filter(_IS_LONG_LINE_SQL).select("doc", "pos", "line")
    intervals = long_lines.groupBy("line").agg(
        F.min(F.struct("doc", "pos")).alias("earliest")
    )
    return (
        skew_join(long_lines, intervals, "line")
        .filter("struct(doc, pos) <> earliest")
        .selectExpr("doc", "pos", "pos + 1 AS end")
    )


def _find_duplicate_segments(
    segments: DataFrame, indexed_lines: DataFrame, min_lines: int
) -> DataFrame:
    """Return ``(doc, pos, end)`` for each duplicate segment, or its long lines if it is too short."""
    duplicates = segments.join(
        indexed_lines.filter("pos = start"), ["doc", "start"], "left_anti"
    )
    segment_sql = "array(struct(start AS pos, start + size(lines) AS end))"
    line_sql = "struct(start + step AS pos, start + step + 1 AS end)"
    long_lines_sql = f"array_compact(transform(lines, (line, step) -> if({_IS_LONG_LINE_SQL}, {line_sql}, NULL)))"
    return duplicates.selectExpr(
        "doc",
        f"inline(if(size(lines) >= {min_lines}, {segment_sql}, {long_lines_sql}))",
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_words: int = LONG_LINE_WORDS
) -> DataFrame:
    """Return ``(doc, first, end)`` for the maximal runs of non-blank lines that repeat earlier ones."""
    segments = _build_segments(docs, min_lines, long_line_words)
    lines = _explode_distinct_segments(segments)
    suffix_array = _build_suffix_array(lines)
    duplicates = (
        _find_duplicate_runs(suffix_array, min_lines)
        .union(_find_duplicate_long_lines(suffix_array))
        .union(_find_duplicate_segments(segments, lines, min_lines))
    )
    prev_max_end = F.max("end").over(
        _line_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn(
            "first", F.when(F.col("pos") > F.nvl(prev_max_end, F.lit(-1)), F.col("pos"))
        )
        .withColumn("first", F.max("first").over(_line_order_window()))
        .groupBy("doc", "first")
        .agg(F.max("end").alias("end"))
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_words: int = LONG_LINE_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of ``min_lines`` or more lines that also occurs earlier.

    By default a single line counts as a run, so only the first occurrence of each non-blank line is
    kept. With a larger ``min_lines``, a line of at least ``long_line_words`` words (split on spaces
    and tabs) still counts as a run, so duplicate unwrapped paragraphs are removed while recurring
    headings are kept.

    Occurrences are ordered by ``doc_id`` and then by position in the input text. Lines are split on
    line feeds and compared after trimming spaces, tabs and carriage returns. Adds ``n_lines``,
    ``n_removed_lines`` and ``n_removed_runs``.

    Every row is returned, with empty text if all its lines are removed. Null and empty texts are
    unchanged and have zero lines. Duplicate rows count as one document and get the same result. A
    null ``doc_id`` sorts first, and different texts with the same id are ordered by their hash.
    """
    runs = materialize(
        find_repeated_runs(docs, min_lines, long_line_words)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs"))
    )
    line_numbers_sql = (
        f"transform(lines, (line, no) -> if({_TRIMMED_LINE_SQL} <> '', no, NULL))"
    )
    gap_starts_sql = (
        "array_prepend(transform(runs, run -> numbers[run.end - 1] + 1), 0)"
    )
    gap_ends_sql = (
        "array_append(transform(runs, run -> numbers[run.first]), size(lines))"
    )
    retained_sql = f"flatten(zip_with({gap_starts_sql}, {gap_ends_sql}, (a, b) -> slice(lines, a + 1, b - a)))"
    # The runs grow with the corpus and must not be broadcast. A hash join avoids sorting the texts.
    deduped = (
        _with_doc_key(docs)
        .drop("text")
        .join(runs.hint("shuffle_hash"), "doc", "left")
        .selectExpr("row", "runs", "string(row.text) AS text")
        .selectExpr("*", f"{_SPLIT_LINES_SQL} AS lines")
        .selectExpr(
            "*", f"if(runs IS NULL, NULL, array_compact({line_numbers_sql})) AS numbers"
        )
        .selectExpr("*", f"{retained_sql} AS kept")
    )
    output_exprs = {
        "text": "if(runs IS NULL, text, array_join(kept, '\\n'))",
        "n_lines": "bigint(if(text <> '', size(lines), 0))",
        "n_removed_lines": "bigint(if(runs IS NULL, 0, size(lines) - size(kept)))",
        "n_removed_runs": "bigint(if(runs IS NULL, 0, size(runs)))",
    }
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: F.expr(expr).alias(name) for name, expr in output_exprs.items()}
    return deduped.select(*columns.values())
