"""Point-in-time matching of captured URLs against blocklists and allowlists, as of each page's fetch date.

Dated entries are converted to validity intervals. Each capture is equi-joined on its host suffixes and
path prefixes, then filtered to the intervals containing its fetch date. Only native Spark functions are used.

Entries are deduplicated per pattern and day, which bounds window partitions by the number of days, and
captures are deduplicated per URL and day. A pattern's history is scanned once per day rather than once
per matching URL, so a hot host with a long history does not cause a join explosion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import quoted
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import stage

VERDICT_COLUMNS = (
    "blocked",
    "n_active",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
)

# Matches scheme, user, host (group 1), port and path (group 2). The query and fragment are ignored.
_URL_PATTERN = r"r'^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)'"


def _host_labels(url_expr: str) -> str:
    return f"array_remove(split(lower(regexp_extract({url_expr}, {_URL_PATTERN}, 1)), '[.]'), '')"


def _path_segments(url_expr: str) -> str:
    return (
        f"array_remove(split(regexp_extract({url_expr}, {_URL_PATTERN}, 2), '/'), '')"
    )


def _build_url_pattern(labels_expr: str, segments_expr: str) -> str:
    return f"concat_ws('/', array_join({labels_expr}, '.'), {segments_expr})"


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert ``list_name, pattern, action, listed_on`` and an optional ``expires_on`` to date intervals.

    A pattern is a host, which also matches its subdomains, and an optional path prefix. The action is
    block, allow or remove. An entry is valid from its listing date until it expires or is superseded by
    a later entry for the same list and pattern. ``valid_to`` is exclusive, and null for open-ended entries.

    For same-day entries, the precedence is block, allow, remove, with ties broken by the latest expiry.
    Entries without a host, a date or a known action are ignored. A null list name counts as a separate list.
    """
    expiry_expr = (
        "date(expires_on)" if "expires_on" in entries_df.columns else "date(null)"
    )
    parsed_df = entries_df.selectExpr(
        "string(list_name) AS list_name",
        f"{_host_labels('pattern')} AS labels",
        f"{_path_segments('pattern')} AS segments",
        "date(listed_on) AS valid_from",
        "array_position(array('remove', 'allow', 'block'), lower(action)) AS strength",
        f"{expiry_expr} AS expires_on",
    )
    daily_df = (
        parsed_df.filter("size(labels) > 0 AND valid_from IS NOT NULL AND strength > 0")
        .groupBy("list_name", "labels", "segments", "valid_from")
        .agg(
            F.expr(
                "max(struct(strength, expires_on IS NULL AS lasting, expires_on)) AS entry"
            )
        )
    )
    next_valid_from = "lead(valid_from) OVER (PARTITION BY list_name, labels, segments ORDER BY valid_from)"
    return daily_df.selectExpr(
        "list_name",
        f"{_build_url_pattern('labels', 'segments')} AS pattern",
        "size(labels) AS n_labels",
        "size(segments) AS n_segments",
        "elt(int(entry.strength), 'remove', 'allow', 'block') AS action",
        "valid_from",
        f"least({next_valid_from}, entry.expires_on) AS valid_to",
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def add_blocklist_verdicts(
    captures_df: DataFrame,
    intervals_df: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add each capture's verdict: ``blocked``, the active entry count ``n_active``, and the highest-precedence entry.

    Entries active on the UTC fetch date are ranked by longest path, then longest host, then block
    before allow, and finally by list name.

    A capture without a host or a timestamp matches nothing and is not blocked. Duplicate rows are preserved,
    an empty list blocks nothing, and other columns pass through unless they collide with a verdict column.
    """
    intervals_df = stage(intervals_df)
    max_labels, max_segments = intervals_df.selectExpr(
        "nvl(max(n_labels), 1)", "nvl(max(n_segments), 0)"
    ).first()
    time_expr = quoted(time_col)
    if dict(captures_df.dtypes)[time_col] == "timestamp":
        time_expr = f"convert_timezone('UTC', {time_expr})"
    # Truncate each URL to the maximum pattern depth, since deeper labels and segments cannot affect a match.
    keyed_df = captures_df.select(
        F.struct(
            *(
                captures_df[quoted(name)]
                for name in captures_df.columns
                if name.lower() not in VERDICT_COLUMNS
            )
        ),
        F.expr(
            f"reverse(slice(reverse({_host_labels(quoted(url_col))}), 1, {max_labels}))"
        ),
        F.expr(f"slice({_path_segments(quoted(url_col))}, 1, {max_segments})"),
        F.expr(f"date({time_expr})"),
    ).toDF("capture", "labels", "segments", "day")
    join_keys = ["labels", "segments", "day"]

    lookups_df = (
        keyed_df.select(*join_keys)
        .filter("size(labels) > 0 AND day IS NOT NULL")
        .distinct()
        .selectExpr("*", "explode(sequence(1, size(labels))) AS hosts")
        .selectExpr("*", "explode(sequence(0, size(segments))) AS depth")
        .selectExpr(
            *join_keys,
            f"{_build_url_pattern('slice(labels, -hosts, hosts)', 'slice(segments, 1, depth)')} AS pattern",
        )
    )
    precedence = "struct(-n_segments, -n_labels, action = 'allow' AS allows, list_name, pattern, valid_from, valid_to)"
    matched_df = stage(
        lookups_df.join(intervals_df.select("pattern"), "pattern", "semi")
    )
    active_df = (
        matched_df.select("pattern", "day")
        .distinct()
        .join(intervals_df, "pattern")
        .filter("valid_from <= day AND (valid_to IS NULL OR day < valid_to)")
        .groupBy("pattern", "day")
        .agg(F.expr("count(*) AS n_active"), F.expr(f"min({precedence}) AS entry"))
    )
    verdicts_df = (
        matched_df.join(broadcast_if_small(active_df), ["pattern", "day"])
        .groupBy(*join_keys)
        .agg(F.expr("sum(n_active) AS n_active"), F.expr("min(entry) AS entry"))
    )
    return keyed_df.join(broadcast_if_small(verdicts_df), join_keys, "left").selectExpr(
        "capture.*",
        "coalesce(NOT entry.allows, false) AS blocked",
        "coalesce(n_active, 0) AS n_active",
        *(f"entry.{name}" for name in VERDICT_COLUMNS[2:]),
    )
