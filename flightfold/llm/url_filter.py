"""Classifies URLs against allow and block rules using a sort-merge range join.

With hosts reversed, a domain and its subdomains form an interval in sort order, and these intervals
are either nested or disjoint. Rules and URLs are therefore sorted together and matched in one
sweep-line pass, with a stack of the rules whose intervals are open. Domains with too many rules for
the stack get a second sweep over their paths. Neither side is broadcast and the sweeps are range
partitioned, so the join handles any number of rules and heavy host skew on either side.
Only built-in Spark operations are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    substring_index,
)

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.llm.expressions import ascii_lower
from flightfold.operators.ordered import Ordered, preceding
from flightfold.storage.scratch import materialize, save_to_scratch

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create ``(verdict, rule)`` rows from a short list like ``[("block", "example.com/ads/")]``."""
    pairs = lit([list(pair) for pair in rules]).cast("array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return pairs_df.selectExpr("pair[0] AS verdict", "pair[1] AS rule")


def _reversed_domain_key(host: Column) -> Column:
    """Convert ``a.example.com`` to ``com.example.a.``, a prefix of all its subdomains' keys."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Parse rules into ``(domain, rule)``, where the greater ``rule`` struct takes precedence."""
    parts = rules.filter("rule IS NOT NULL AND verdict IN ('allow', 'block')").select(
        ascii_lower(substring_index("rule", "/", 1)).alias("host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("path"),
        "verdict",
    )
    rule_expr = """struct(
        length(host) + length(path) AS length, length(host) AS host_length, verdict, host, path)"""
    return parts.select(
        _reversed_domain_key(parts.host).alias("domain"),
        *aliased_columns(rule=rule_expr),
    )


def _stack_push_events(intervals: DataFrame) -> DataFrame:
    """Return each interval's start key and ``level``, the stack depth after it is pushed."""
    # 0xFF never occurs in UTF-8, so the interval's end sorts after every key with that prefix.
    endpoints = intervals.selectExpr("*", "explode(array(1, -1)) AS step").selectExpr(
        "*", "concat(binary(prefix), IF(step = 1, X'', X'FF')) AS position"
    )
    swept = Ordered.of(endpoints, [], ["position"]).add(open=preceding("sum", "step"))
    return swept.rows.filter("step = 1").selectExpr(
        "prefix AS key", "open + 1 AS level", "struct(prefix, rules) AS pushed"
    )


def _sweep_prefix_intervals(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Replace each URL's ``key`` with the ``stack`` of ``(prefix, rules)`` whose prefix matches it,
    and update ``best`` to the highest-precedence matching rule.

    Each stack slot holds the last interval pushed at its level, until that interval closes.
    """
    push_events = save_to_scratch(
        _stack_push_events(intervals), height="coalesce(max(level), 1)"
    )
    slots = {
        f"slot_{level}": preceding("nearest", f"IF(level = {level}, pushed, NULL)")
        for level in range(1, push_events.totals["height"] + 1)
    }
    merged = union_all(
        [urls.selectExpr("*", "xxhash64(page_id, path) AS spread"), push_events.rows]
    )
    swept = (
        Ordered.of(merged, [], ["key", "spread"])
        .add(**slots)
        .rows.filter("level IS NULL")
    )
    stack_expr = (
        f"filter(array({', '.join(slots)}), slot -> startswith(key, slot.prefix))"
    )
    matching_rules = "filter(flatten(stack.rules), rule -> startswith(path, rule.path))"
    with_stack = swept.select(*urls.columns, *aliased_columns(stack=stack_expr)).drop(
        "key"
    )
    return with_stack.withColumn(
        "best", expr(f"greatest(best, array_max({matching_rules}))")
    )


def _sweep_paths(urls: DataFrame, rules: DataFrame, at_rule_limit: str) -> DataFrame:
    """Match URLs under domains that reached the rule limit against all those domains' ``rules``."""
    intervals = rules.groupBy(
        *aliased_columns(prefix="concat(domain, '#', rule.path)")
    ).agg(*aliased_columns(rules="array(max(rule))"))
    capped_domains_expr = f"filter(stack, slot -> {at_rule_limit}).prefix AS crowded"
    urls = materialize(
        urls.selectExpr(
            "* EXCEPT (stack)",
            capped_domains_expr,
            "monotonically_increasing_id() AS row",
        )
    )
    keyed = urls.selectExpr(
        "* EXCEPT (crowded)", "explode(crowded) AS domain"
    ).selectExpr("*", "concat(domain, '#', path) AS key")
    path_matches = _sweep_prefix_intervals(keyed, intervals).groupBy(
        "row", "page_id", "host", "path"
    )
    return union_all(
        [
            urls.filter("size(crowded) = 0"),
            path_matches.agg(*aliased_columns(best="max(best)")),
        ]
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", stacked_rules: int = 16
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. ``rules`` has columns ``verdict``
    (allow or block; other rows are ignored) and ``rule``, a host followed by a path prefix. A rule
    covers its host and all subdomains. The longest matching rule wins; ties go to the longer host,
    then to block. With no match, ``rule`` is null and the verdict is ``default``. Null and
    duplicate ids are preserved. ``stacked_rules`` caps the rules per domain on the stack and does
    not affect verdicts. URLs are never truncated, other columns are not read, and empty input
    returns no rows.
    """
    rules = _parse_rules(rules)
    at_rule_limit = f"size(slot.rules) = {stacked_rules}"
    domains = save_to_scratch(
        rules.selectExpr(
            "*", "row_number() OVER (PARTITION BY domain ORDER BY rule) AS place"
        )
        .filter(f"place <= {stacked_rules}")
        .groupBy("domain")
        .agg(
            *aliased_columns(
                slot="struct(domain AS prefix, collect_list(rule) AS rules)"
            )
        ),
        crowded=f"count_if({at_rule_limit})",
    )
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None).cast(dict(rules.dtypes)["rule"]).alias("best"),
    )
    classified = _sweep_prefix_intervals(
        urls.withColumn("key", _reversed_domain_key(urls.host)),
        domains.rows.select("slot.*"),
    )
    if domains.totals["crowded"]:
        capped_domains = domains.rows.filter(at_rule_limit)
        classified = _sweep_paths(
            classified, rules.join(capped_domains, "domain", "left_semi"), at_rule_limit
        )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return classified.select(
        "page_id",
        "host",
        "path",
        *aliased_columns(rule="best.host || best.path"),
        verdict,
    )
