"""URL filtering with a sort-merge range join, using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and the sorted keys that share
a prefix form one interval. These intervals nest. URLs and interval endpoints are sorted together
and scanned with a sweep line that pushes a rule at its start and pops it at its end, so the stack at
each URL holds exactly the matching rules. The first sweep matches hosts, and the second matches paths.

Neither side is broadcast, and a URL is never joined to a non-matching rule.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    when,
)

from chatmood.llm.columns import ascii_lower
from chatmood.operators.sampling import hash_sample
from chatmood.scratch import materialize, release_materialized
from chatmood.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"
_SAMPLES_PER_RANGE = 20


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path``, the best matching ``rule`` and the ``verdict`` for each row of ``pages``.

    ``rules`` has ``host, path, verdict``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. Precedence is longest rule, then longest host, then block over allow. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A rule with a null path matches every path,
    and one with a null host or verdict is ignored.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated independently, including
    duplicates and rows with null IDs. Other columns are ignored, and empty input yields empty output.
    """
    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    page = struct("page_id", host.alias("host"), path.alias("path")).alias("page")
    parsed = pages.select(page, monotonically_increasing_id().alias("row"))
    parsed = materialize(parsed.withColumn("key", _reverse_host(col("page.host"))))
    rules = materialize(_canonicalize_rules(rules))

    hosts = rules.select(
        col("host_key").alias("prefix"), col("host_key").alias("rule")
    ).distinct()
    host_matches = _sweep_line_join(parsed, hosts).select(
        "page", "row", explode_outer("stack").alias("host_key")
    )
    path_key = coalesce(concat("host_key", lit("/"), "page.path"), lit(""))
    host_matches = materialize(
        host_matches.select("page", "row", path_key.alias("key"))
    )
    release_materialized(parsed)

    rule_matches = _sweep_line_join(host_matches, rules.select("prefix", "rule"))
    best_matches = rule_matches.groupBy("row", "page").agg(
        F.max(array_max("stack")).alias("rule")
    )
    verdict = coalesce("rule.verdict", lit(default))
    return best_matches.select(
        "page.*", col("rule.text").alias("rule"), verdict.alias("verdict")
    )


def _reverse_host(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``. The trailing dot prevents a prefix match on ``www2``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate to one ``rule`` per ``prefix``, as a struct that sorts by precedence."""
    normalized = rules.select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    text = concat("host", "path")
    precedence = (length(text).alias("length"), length("host").alias("host_length"))
    rule = struct(
        *precedence,
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        text.alias("text"),
    )
    keyed = (
        normalized.dropna()
        .where(~col("host").contains("/"))
        .withColumn("host_key", _reverse_host(col("host")))
    )
    prefix = concat("host_key", lit("/"), "path").alias("prefix")
    return keyed.groupBy("host_key", prefix).agg(F.max(rule).alias("rule"))


def _sweep_line_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return ``page, row, stack``, with the ``rule`` of each distinct ``prefix`` of the ``key``, outermost first.

    Events are range-partitioned into roughly equal sizes, splitting hot keys where needed to avoid skew.
    Each interval is replicated to every range it overlaps, so the ranges can be swept independently.
    """
    points = points.withColumn("key", col("key").cast("binary"))
    start = col("prefix").cast("binary")
    end = concat(start, lit(_PREFIX_END_SENTINEL))
    intervals = intervals.select("rule", start.alias("opening"), end.alias("closing"))
    sentinel_row = lit(-1).cast("bigint")
    bounds = _range_bounds(
        points.select("key", "row").union(intervals.select("opening", sentinel_row))
    )

    first_range, last_range = (
        _find_range_index(bounds, col(name), sentinel_row)
        for name in ("opening", "closing")
    )
    endpoints = intervals.select(
        "*", explode(sequence(first_range, last_range)).alias("range")
    )
    endpoints = endpoints.selectExpr(
        "range", "rule", "stack(2, opening, 1, closing, -1) AS (key, step)"
    )
    window = (
        Window.partitionBy("range")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).cast("int").alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1

    point_events = points.withColumns(
        {"range": _find_range_index(bounds, col("key"), col("row")), "step": lit(0)}
    )
    events = point_events.unionByName(endpoints, allowMissingColumns=True).select(
        "*", depth
    )
    pushed = (
        when((col("step") == 1) & (col("depth") == level + 1), col("rule"))
        for level in range(max_depth)
    )
    rules_by_level = array(
        *(last(rule, ignorenulls=True).over(window) for rule in pushed)
    )
    with_stack = events.withColumn("stack", F.slice(rules_by_level, 1, col("depth")))
    return with_stack.where("step = 0").select("page", "row", "stack")


def _range_bounds(positions: DataFrame) -> list[str]:
    """Return SQL literals that split ``key, row`` into one range per shuffle partition, using a bounded sample."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(positions.sparkSession)
    sample = sorted(hash_sample(positions, ["key", "row"], sample_size).collect())
    return [
        f"named_struct('key', X'{key.hex()}', 'row', {row}L)"
        for key, row in sample[::_SAMPLES_PER_RANGE][1:]
    ]


def _find_range_index(bounds: list[str], key: Column, row: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``(key, row)``, using binary search."""
    if not bounds:
        return lit(0)
    sorted_bounds = expr(f"array({', '.join(bounds)})")
    position = struct(key.alias("key"), row.alias("row"))

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_bounds, index + step - 1) <= position, index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )
