"""Match each URL capture against the block and allow lists as of its fetch time.

All logic uses Spark SQL expressions. Small lists are broadcast, so captures are matched without a shuffle.
With larger lists, ``OrderedGroups`` handles skew by splitting any host with a large share of the captures or
entries into time ranges. Both strategies produce the same results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql import extend
from cohortwise.llm.skew import skew_aware_left_join
from cohortwise.llm.tasks import unique_column_name, with_struct_fields
from cohortwise.operators.groups import OrderedGroups, fits_broadcast, lookup_join
from cohortwise.workspace import materialize

# In ascending precedence, used to break ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
_HISTORY_KEYS = ["list_name", "pattern"]
# The broadcast strategy needs one join per pattern shape (host label count, path segment count).
_MAX_PATTERN_SHAPES = 32
# Wraps an active entry in a sortable struct whose maximum is the highest-priority match.
_RANKED_ENTRY_SQL = """struct(width, depth, {latest}.action = 'block' AS blocks, struct({list_name} AS list_name, pattern,
    {latest}.action AS action, {latest}.valid_from AS valid_from, {latest}.valid_to AS valid_to) AS entry)"""
_IS_ACTIVE_SQL = "{0}.action IS NOT NULL AND coalesce(fetched_at < {0}.valid_to, true)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``entries`` to rows of ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    An entry has ``list_name``, ``pattern`` (a domain, or a domain and path), ``action`` (one of
    ``ACTIONS``), ``listed_at`` and ``expires_at``. It is valid from ``listed_at`` until it expires or its
    list has a newer entry for the pattern. ``valid_to`` is exclusive, and null means open-ended. A removal
    only closes the previous interval. Entries are deduplicated, and the latest expiry breaks remaining ties.
    Entries without a host, a date or a known action are ignored. A null list name is treated as a separate list.
    """
    labels, segments = _parts(F.col("pattern"))
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    valid_entries = entries.where(
        (F.size(labels) > 0) & F.col("listed_at").isNotNull() & (precedence > 0)
    ).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        "action",
        precedence.alias("precedence"),
        F.col("listed_at").alias("valid_from"),
        "expires_at",
    )
    order_by = ["valid_from", "precedence", "isnull(expires_at)", "expires_at"]
    history = OrderedGroups.of(
        materialize(valid_entries.distinct()), _HISTORY_KEYS, order_by
    ).following(replaced_at="valid_from")
    valid_to = F.least("replaced_at", "expires_at").alias("valid_to")
    intervals = history.rows().select(*_HISTORY_KEYS, "action", "valid_from", valid_to)
    return intervals.where(
        "action != 'remove' AND coalesce(valid_from < valid_to, true)"
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` and ``fetched_at`` against ``entries`` (see ``build_validity_intervals``).

    A pattern also matches its subdomains and subpaths, compared by whole segments. Scheme, user, port,
    query and host case are ignored. Among active entries, the longest domain wins, then the longest path.
    Ties go to block over allow, then to the greatest list name.

    Adds ``blocked``, ``active_entries`` and the winning entry's ``list_name``, ``pattern``, ``action``,
    ``valid_from`` and ``valid_to``. Captures with no match, a null URL or a null fetch time are not blocked
    and have null entry columns. Duplicate captures are preserved.

    Long URLs are not truncated. Empty ``entries`` block nothing, and empty ``captures`` produce no rows.
    Other columns pass through unless an output column of the same name overwrites them.
    """
    intervals = materialize(build_validity_intervals(entries))
    labels, segments = _parts(F.col("pattern"))
    shapes = sorted(
        intervals.select(F.size(labels), F.size(segments))
        .distinct()
        .take(_MAX_PATTERN_SHAPES + 1)
    )
    rows = captures.select(F.struct("*").alias("row"), "url", "fetched_at")
    if len(shapes) <= _MAX_PATTERN_SHAPES and fits_broadcast(intervals):
        matched = _match_with_broadcast(rows, intervals, shapes or [(1, 0)])
    else:
        matched = _match_with_as_of_join(rows, intervals)
    result = F.struct(
        F.col("deciding.blocks").eqNullSafe(True).alias("blocked"),
        F.coalesce("active", F.lit(0)).cast("long").alias("active_entries"),
        "deciding.entry.*",
    )
    result_column = unique_column_name(captures, "verdict")
    return with_struct_fields(
        matched.select("row.*", result.alias(result_column)), F.col(result_column)
    ).drop(result_column)


def _match_with_broadcast(
    rows: DataFrame, intervals: DataFrame, shapes: list[tuple[int, int]]
) -> DataFrame:
    """Add the ``deciding`` entry and ``active`` entry count using binary search over broadcast list histories."""
    history = F.sort_array(
        F.collect_list(F.struct("valid_from", "valid_to", "action"))
    ).alias("history")
    lists = F.collect_list(F.struct("list_name", "history")).alias("lists")
    lookup = F.broadcast(
        materialize(
            intervals.groupBy(_HISTORY_KEYS).agg(history).groupBy("pattern").agg(lists)
        )
    )
    step_sizes = ", ".join(
        str(2**bit) for bit in range(intervals.count().bit_length(), -1, -1)
    )
    search_step = "(begun, step) -> begun + if(get(list.history, begun + step - 1).valid_from <= fetched_at, step, 0)"
    ranked_entry = _RANKED_ENTRY_SQL.format(
        latest="get(list.history, begun - 1)", list_name="list.list_name"
    )
    latest_entries = f"transform(lists, list -> aggregate(array({step_sizes}), 0, {search_step}, begun -> {ranked_entry}))"
    active_entries = f"coalesce(filter({latest_entries}, each -> {_IS_ACTIVE_SQL.format('each.entry')}), array())"

    rows = rows.withColumns(
        dict(zip(["labels", "segments"], _parts(F.col("url")))) | {"met": F.array()}
    )
    for width, depth in shapes:
        candidates = extend(rows, width=str(width), depth=str(depth)).withColumn(
            "pattern", _covering_pattern()
        )
        rows = extend(
            candidates.join(lookup, "pattern", "left"),
            met=f"concat(met, {active_entries})",
        ).drop("lists")
    return extend(rows, deciding="array_max(met)", active="size(met)")


def _match_with_as_of_join(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``deciding`` and ``active`` for lists of any size, matching each distinct non-null URL and time once."""
    join_key = F.struct("url", "fetched_at").alias("visit")
    visits = rows.select("url", "fetched_at").dropna().distinct()
    matches = _as_of_join(_with_covering_patterns(visits, intervals), intervals).where(
        _IS_ACTIVE_SQL.format("latest")
    )
    best_match = F.max(
        F.expr(_RANKED_ENTRY_SQL.format(latest="latest", list_name="list_name"))
    ).alias("deciding")
    results = materialize(
        matches.groupBy(join_key).agg(F.count("*").alias("active"), best_match)
    )
    return skew_aware_left_join(rows.select("row", join_key), results, ["visit"])


def _covering_pattern() -> Column:
    """Build a parsed URL's pattern of ``width`` labels and ``depth`` segments, or null if the URL has too few."""
    pattern = _build_pattern(
        F.expr("slice(labels, -width, width)"), F.expr("slice(segments, 1, depth)")
    )
    return F.when(F.expr("size(labels) >= width AND size(segments) >= depth"), pattern)


def _with_covering_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each URL into one row per candidate ``pattern``, up to the maximum sizes found in ``intervals``."""
    max_sizes = intervals.agg(
        *(F.max(F.size(parts)) for parts in _parts(F.col("pattern")))
    ).first()
    max_labels, max_segments = (size or 0 for size in max_sizes)
    labels, segments = _parts(F.col("url"))
    parsed = visits.withColumns({"labels": labels, "segments": segments}).where(
        "size(labels) > 0"
    )
    domains = parsed.withColumn(
        "width",
        F.expr(f"explode(sequence(1, least(size(labels), {max(max_labels, 1)})))"),
    )
    paths = domains.withColumn(
        "depth", F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))")
    )
    return paths.select(
        "url", "fetched_at", "width", "depth", _covering_pattern().alias("pattern")
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the ``latest`` interval started by fetch time in each list with the pattern, using a time-sorted union."""
    history_keys = materialize(intervals.select(_HISTORY_KEYS).distinct())
    capture_events = lookup_join(
        candidates, history_keys, ["pattern"], "hash(url, fetched_at)", "inner"
    )
    interval = F.struct("action", "valid_from", "valid_to").alias("interval")
    start_events = intervals.select(
        *_HISTORY_KEYS, F.col("valid_from").alias("fetched_at"), interval
    )
    timeline = materialize(
        capture_events.unionByName(start_events, allowMissingColumns=True)
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    filled = (
        OrderedGroups.of(timeline, _HISTORY_KEYS, ["fetched_at", "url"])
        .preceding(latest="`interval`")
        .rows()
    )
    return filled.where("url IS NOT NULL")


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)
