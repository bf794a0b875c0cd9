"""Point-in-time URL filtering against blocklists and allowlists, using only built-in Spark functions.

The dated entries for each list and pattern are converted to validity intervals. Each capture is expanded into its
candidate patterns, and those that are listed are looked up as of the fetch time. This as-of join merges intervals and
captures in one range-partitioned sort, so its cost scales with the sum of their sizes rather than the product, and a
hot host is spread across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copydesk.operators.joins import join_hot_keys, unique_column_name, union_all
from copydesk.operators.ordering import Scan, lead_scan, scan_in_order
from copydesk.sources.scratch import stored

# Valid actions in ascending priority, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Captures the host (group 1) and path (group 2), skipping the optional scheme, userinfo and port.
URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[^/?#:\s]++)(?::[0-9]*+)?"
    r"(/[^?#]*+)?(?:[?#]|\s*$)"
)
INVALID_PERCENT_PATTERN = "%(?![0-9a-f]{2})"
# The full stop, and its ideographic, full-width and half-width forms.
LABEL_SEPARATOR_PATTERN = "[.\u3002\uff0e\uff61]"
NUMERIC_HOST_PATTERN = r"^\[|^[0-9.]+$"
# One part of an IPv4 address, in hexadecimal, octal or decimal. Any more digits would overflow 32 bits.
IPV4_PART_PATTERN = r"^(?:0x0*+[0-9a-f]{0,8}|0++[0-7]{0,11}|[1-9][0-9]{0,9})\z"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to non-overlapping validity intervals for each list and pattern.

    `entries` has `list_name`, `pattern`, `action`, `effective_at` and `expires_at`. A pattern is a host with an
    optional path. A block or allow entry is valid from `effective_at` until it expires or is superseded by the list's
    next entry for that pattern, such as a `remove`. Returns `list_name`, the normalized `pattern`, `action`,
    `valid_from` and `valid_to` (exclusive, or null for an open-ended interval).

    Entries missing a host, a known action or an effective date are ignored. A null `list_name` is treated like any
    other name. Timestamp ties are resolved by action (`block` > `allow` > `remove`), then by latest expiry. Duplicate
    entries count once.
    """
    action_priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    precedence = F.struct(
        action_priority, F.col("expires_at").isNull(), "expires_at", "action"
    )
    parsed = entries.select(
        "list_name",
        "action",
        "effective_at",
        "expires_at",
        *_parse_url(F.col("pattern"))
    )
    changes = (
        parsed.where(
            (F.size("labels") > 0)
            & (action_priority > 0)
            & F.col("effective_at").isNotNull()
        )
        .groupBy(
            _entry_key(_build_pattern(F.col("labels"), F.col("segments"))),
            "effective_at",
        )
        .agg(F.max(precedence).alias("stated"))
    )
    ordered = scan_in_order(
        changes, "entry", "effective_at", replaced_at=lead_scan(F.col("effective_at"))
    )
    return ordered.select(
        "entry.*",
        "stated.action",
        F.col("effective_at").alias("valid_from"),
        F.least("replaced_at", "stated.expires_at").alias("valid_to"),
    ).where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture's `url` against the entries active at its `fetched_at`; see `build_validity_intervals`.

    A pattern also matches its subdomains and subpaths, on whole labels and segments. Matching is insensitive to case,
    scheme, userinfo, port, query, fragment, percent-encoding, backslashes, dot segments and IPv4 notation. Among
    active entries, precedence goes to the longest host, then the longest path, then `block`, then the list name that
    sorts last.

    Adds `verdict` (`block`, `allow` or `unlisted`) and the winning entry's `list_name`, `pattern`, `valid_from` and
    `valid_to`. The verdict is `unknown` if `fetched_at` is null or the URL is null, empty or has no host. There is no
    URL length limit, and duplicate rows each get a verdict. Existing columns with these names are overwritten and all
    others are preserved. If `entries` is empty, all valid captures are unlisted; if `captures` is, so is the result.
    """
    capture_col = unique_column_name(captures, "capture")
    decision_col = unique_column_name(captures, "decision")
    keyed = captures.withColumn(
        capture_col, F.struct(*_parse_url(F.col("url")), "fetched_at")
    )
    is_valid = (F.size(F.col(capture_col)["labels"]) > 0) & F.col(
        "fetched_at"
    ).isNotNull()
    intervals = stored(build_validity_intervals(entries))
    lookups = _match_entries(
        keyed.where(is_valid).select(F.col(capture_col).alias("capture")).distinct(),
        intervals,
    )

    precedence = F.struct(
        "n_labels",
        "n_segments",
        "active.action",
        "entry.*",
        "active.valid_from",
        "active.valid_to",
    )
    decisions = (
        _as_of_join(lookups, intervals)
        .groupBy("capture")
        .agg(F.max(precedence))
        .toDF(capture_col, decision_col)
    )
    verdict = F.when(
        is_valid, F.coalesce(F.col(decision_col)["action"], F.lit("unlisted"))
    ).otherwise("unknown")
    entry_columns = {
        name: F.col(decision_col)[name]
        for name in ("list_name", "pattern", "valid_from", "valid_to")
    }
    joined = join_hot_keys(keyed, decisions, [capture_col], "left")
    return joined.withColumns({"verdict": verdict, **entry_columns}).drop(
        capture_col, decision_col
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host `labels` and path `segments`; neither is ever null."""
    # Match browser behavior: treat backslashes as slashes, and strip tabs and line breaks.
    normalized_url = F.lower(F.translate(F.coalesce(url, F.lit("")), "\\\t\n\r", "/"))

    def extract_parts(group: int, separator: str) -> Column:
        component = F.rtrim(F.regexp_extract(normalized_url, URL_PATTERN, group))
        escaped = F.replace(
            F.regexp_replace(component, INVALID_PERCENT_PATTERN, "%25"),
            F.lit("+"),
            F.lit("%2B"),
        )
        return F.array_remove(F.split(F.lower(F.url_decode(escaped)), separator), "")

    labels = _normalize_ipv4(extract_parts(1, LABEL_SEPARATOR_PATTERN))
    segments = _remove_dot_segments(extract_parts(2, "/"))
    return labels.alias("labels"), segments.alias("segments")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so that Spark evaluates it only once."""
    return F.transform(F.array(value), func)[0]


def _normalize_ipv4(labels: Column) -> Column:
    """Convert a host that browsers parse as IPv4, such as `0xc0.0.513`, to four octets. Other hosts are unchanged."""

    def parse_number(label: Column) -> Column:
        value = F.when(
            label.startswith("0x"), F.conv(F.replace(label, F.lit("x")), 16, 10)
        )
        return (
            value.when(label.startswith("0"), F.conv(label, 8, 10))
            .otherwise(label)
            .cast("long")
        )

    def to_octets(parts: Column) -> Column:
        # The last part expands to fill the remaining octets.
        leading = F.slice(parts, 1, F.size(parts) - 1)
        last = F.element_at(parts, -1)
        n_remaining = 5 - F.size(parts)
        last_octets = F.array(
            *[F.shiftright(last, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)]
        )
        is_in_range = F.forall(leading, lambda part: part < 256) & (
            last < F.pow(256, n_remaining)
        )
        return F.when(
            is_in_range,
            F.concat(leading, F.slice(last_octets, -n_remaining, n_remaining)).cast(
                "array<string>"
            ),
        )

    def normalize_host(host: Column) -> Column:
        is_ipv4 = F.size(host).between(1, 4) & F.forall(
            host, lambda label: label.rlike(IPV4_PART_PATTERN)
        )
        return F.coalesce(
            F.when(is_ipv4, _bind_once(F.transform(host, parse_number), to_octets)),
            host,
        )

    return _bind_once(labels, normalize_host)


def _remove_dot_segments(segments: Column) -> Column:
    """Normalize a path by dropping `.` segments and resolving each `..` to its parent."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    def resolve_path(parts: Column) -> Column:
        resolved = F.aggregate(parts, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(parts, ".."), resolved).otherwise(parts)

    return _bind_once(F.array_remove(segments, "."), resolve_path)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _entry_key(pattern: Column) -> Column:
    return F.struct("list_name", pattern.alias("pattern")).alias("entry")


def _match_entries(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every `entry` whose pattern matches its URL, regardless of when the entry is valid."""
    listed_patterns = intervals.select("list_name", "pattern").distinct()
    depths = (
        F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
        F.size(F.split("pattern", "/")) - 1,
    )
    # Cap the expansion at the maximum pattern depths, since deeper parts of a URL cannot match.
    max_labels, max_segments = intervals.agg(
        *[F.coalesce(F.max(depth), F.lit(1)) for depth in depths]
    ).first()

    labels = F.col("capture.labels")
    segments = F.col("capture.segments")
    suffix_sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    host_sizes = F.when(
        F.array_join(labels, ".").rlike(NUMERIC_HOST_PATTERN), F.array(F.size(labels))
    ).otherwise(suffix_sizes)
    candidate_pattern = _build_pattern(
        F.slice(labels, -F.col("n_labels"), "n_labels"),
        F.slice(segments, 1, "n_segments"),
    )
    candidates = (
        captures.withColumn("n_labels", F.explode(host_sizes))
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
            ),
        )
        .withColumn("pattern", candidate_pattern)
    )
    matches = join_hot_keys(candidates, listed_patterns, ["pattern"])
    return matches.select(
        "capture", "n_labels", "n_segments", _entry_key(F.col("pattern"))
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the lookups fetched within a validity interval of their entry, adding that interval as `active`."""
    interval = F.struct("action", "valid_from", "valid_to").alias("opened")
    events = union_all(
        [
            intervals.select(
                _entry_key(F.col("pattern")), F.col("valid_from").alias("at"), interval
            ),
            lookups.withColumn("at", F.col("capture.fetched_at")),
        ]
    )
    forward_fill = Scan(
        F.col("opened"),
        lambda value, order: F.max_by(value, F.when(value.isNotNull(), order)),
        lambda value, window: F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.coalesce,
    )
    # Interval rows have a null `capture`, so they sort before captures with the same timestamp.
    merged = scan_in_order(
        events.withColumn("at", F.struct("at", "capture")),
        "entry",
        "at",
        active=forward_fill,
    )
    is_expired = F.coalesce(
        F.col("active.valid_to") <= F.col("capture.fetched_at"), F.lit(False)
    )
    return merged.where(
        F.col("capture").isNotNull() & F.col("active").isNotNull() & ~is_expired
    )
