"""Point-in-time URL filtering against blocklists and allowlists. Runs entirely in the JVM.

A list entry ``(list_name, verdict, pattern, action, dated)`` adds or removes a rule at a timestamp.
``verdict`` is ``block`` or ``allow``. A pattern is either a domain, which also matches subdomains,
or a host with a path, which matches everything at or below that path on that exact host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.operators.groups import skew_join
from reelsync.operators.ordering import partition_by_range, with_preceding_aggregate
from reelsync.sources.scratch import materialize

_RULE_KEY = ["pattern", "list_name", "verdict"]
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/\\?#:\s]++)(?::[0-9]*+)?+(?=[/\\?#]|\s*$)([^?#]*+)"
)
_MAX_HOST_LENGTH = 253


def extract_host(url: Column) -> Column:
    """Return the lower-case host without userinfo, port or surrounding dots, or null if absent."""
    host = F.btrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    return F.when(F.length(host).between(1, _MAX_HOST_LENGTH), host)


def _extract_path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL, 2)), r"[/\\]"), ""
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return rule validity intervals as ``(pattern, list_name, verdict, valid_from, valid_to)``.

    An interval runs from the first ``add`` (inclusive) to the next ``remove`` (exclusive), with a
    null ``valid_to`` if there is none. Adding an active rule or removing an absent one is a no-op,
    and a remove takes precedence over an add with the same timestamp. Entries with a null field, an
    unknown verdict or action, or a pattern without a host are ignored. Patterns are normalised like
    URLs.
    """
    pattern = F.col("pattern").cast("string")
    events = (
        entries.select(
            F.concat(
                extract_host(pattern),
                F.concat_ws("/", F.lit(""), _extract_path_segments(pattern)),
            ),
            F.col("list_name").cast("string"),
            "verdict",
            "action",
            F.col("dated").cast("timestamp"),
        )
        .toDF(*_RULE_KEY, "action", "dated")
        .filter("verdict IN ('block', 'allow') AND action IN ('add', 'remove')")
        .dropna()
        .distinct()
    )
    added_at, removed_at = (
        F.expr(f"if(action = '{action}', dated, NULL)") for action in ("add", "remove")
    )
    partitioned = partition_by_range(events, _RULE_KEY, ["dated", "action"])
    return (
        with_preceding_aggregate(
            partitioned, _RULE_KEY, "last_removed", F.max, removed_at
        )
        .groupBy(*_RULE_KEY, "last_removed")
        .agg(F.min(added_at).alias("valid_from"), F.min(removed_at).alias("valid_to"))
        .filter("valid_from < valid_to OR valid_to IS NULL")
        .drop("last_removed")
    )


def _match_url_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``(fetch, at, pattern)`` for each listed pattern matching a URL, ignoring validity."""
    max_depth = intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1
    domain_suffixes = "transform(labels, (label, i) -> array_join(slice(labels, i + 1, size(labels)), '.'))"
    path_prefixes = (
        "transform(path, (segment, i) -> concat_ws('/', host, slice(path, 1, i + 1)))"
    )
    candidates = (
        fetches.withColumn("labels", F.expr("split(host, '[.](?![0-9.]+$)')"))
        .withColumn(
            "path", F.slice(_extract_path_segments(F.col("url")), 1, max_depth - 1)
        )
        .selectExpr(
            "fetch",
            "at",
            f"explode(concat({domain_suffixes}, {path_prefixes})) AS pattern",
        )
    )
    listed_patterns = intervals.select("pattern").distinct()
    return skew_join(candidates, listed_patterns, "pattern", "left_semi").distinct()


def _join_active_rules(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join lookups to each rule's latest interval, keeping those still valid at fetch time.

    Lookups and interval starts are sorted into one timeline per rule. The timeline is range
    partitioned so that a heavily skewed host is spread across many tasks.
    """
    rule_lookups = skew_join(
        lookups, intervals.select(*_RULE_KEY).distinct(), "pattern"
    )
    interval_starts = intervals.selectExpr(
        *_RULE_KEY, "valid_from AS at", "(valid_from, valid_to) AS period"
    )
    timeline = materialize(
        rule_lookups.unionByName(interval_starts, allowMissingColumns=True)
    )
    partitioned = partition_by_range(timeline, _RULE_KEY, ["at", "fetch"])
    return (
        with_preceding_aggregate(
            partitioned, _RULE_KEY, "latest", F.max, F.col("period")
        )
        .filter(
            "fetch IS NOT NULL AND latest IS NOT NULL AND nvl(at < latest.valid_to, true)"
        )
        .select("fetch", *_RULE_KEY, "latest.*")
    )


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture ``(url, fetched_at)`` against the rules active at its fetch time.

    Adds ``host``, ``blocked``, ``n_rules`` (the number of applicable rules), and the deciding rule's
    ``pattern``, ``list_name``, ``valid_from`` and ``valid_to``. The longest pattern takes precedence;
    ties are broken by block over allow, then by list name. Captures without a host, timestamp or
    matching rule are not blocked. All rows are returned, and duplicates get the same verdict.
    """
    intervals = materialize(build_validity_intervals(entries))
    url = F.col("url").cast("string")
    fetched_at = F.col("fetched_at").cast("timestamp")
    fetches = captures.select(
        F.struct("*").alias("row"),
        F.unhex(F.md5(F.to_json(F.struct(url, F.unix_micros(fetched_at))))).alias(
            "fetch"
        ),
        url.alias("url"),
        fetched_at.alias("at"),
        extract_host(url).alias("host"),
    )
    active_rules = _join_active_rules(
        _match_url_patterns(fetches.filter("at IS NOT NULL"), intervals), intervals
    )
    precedence = F.expr("(-length(pattern), verdict = 'allow', list_name)")
    verdicts = active_rules.groupBy("fetch").agg(
        F.count("*").alias("n_rules"),
        F.min_by(F.struct(*active_rules.columns), precedence).alias("rule"),
    )
    output_exprs = {
        "host": "host",
        "blocked": "rule.verdict <=> 'block'",
        "n_rules": "coalesce(n_rules, 0)",
    } | {
        name: f"rule.{name}"
        for name in ("pattern", "list_name", "valid_from", "valid_to")
    }
    columns = {
        name.lower(): F.col("row")[name].alias(name) for name in captures.columns
    }
    columns |= {name: F.expr(expr).alias(name) for name, expr in output_exprs.items()}
    return skew_join(fetches, verdicts, "fetch", "left").select(*columns.values())
