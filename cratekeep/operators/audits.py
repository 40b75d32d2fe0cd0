"""Audit rules: their violation conditions, the exceptions that exempt albums from them, and the resulting findings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cratekeep.conventions import Conventions
from cratekeep.functions.sql import (
    any_of,
    columns,
    literal,
    true_condition_names,
    is_in,
    case_when,
)
from cratekeep.functions.text import ascii_lower
from cratekeep.operators.library import Catalog
from cratekeep.operators.skew import skew_join
from cratekeep.sources.tallies import ObservedMetrics, create_metrics_df
from cratekeep.sources.workspace import materialize

ARTIST_RULES = ("artist_untagged", "artist_both", "artist_either")
REVIEW_RULES = (*ARTIST_RULES, "album_name", "mixed_discs")

# Rules that produce one finding per violating track, mapped to the tag column that the finding reports.
TRACK_RULES = {
    "year_format": "tagyear",
    "year_missing": "tagyear",
    "placeholder_artist": "tagalbumartist",
}

# Rules on an album's visible and hidden image counts. Both counts are null if the album has no images.
IMAGE_RULES = {
    "no_cover": "coalesce(images, 0) = 0",
    "single_image": "images <=> 1",
    "hidden_images": "coalesce(hidden, 0) > 0",
}

ALL_RULES = (*TRACK_RULES, *REVIEW_RULES, *IMAGE_RULES, "embedded_art")

HEALTH_GROUPS = {
    "year": ("year_format", "year_missing"),
    "art": ("no_cover", "hidden_images", "embedded_art"),
    "tag": ("placeholder_artist", "artist_either", "album_name", "mixed_discs"),
}

MULTI_DISC_EXCEPTION_TYPE = "Temp MultiDisc"

# Track columns required by the review rules and by the full rule set, respectively.
REVIEWED_COLUMNS = (
    "folder_path",
    "artist",
    "album",
    "tagartist",
    "tagalbumartist",
    "tagalbum",
    "discnum",
)
AUDITED_COLUMNS = (*REVIEWED_COLUMNS, "year", "tagyear", "tagpicture")

_ALBUM_GROUP_COLUMNS = ("album_path", "folder_path", "artist", "album")
_IS_ALBUM = "true AS is_album"

# Maps an exception type to the rule family it applies to; null for an unknown type.
_EXCEPTION_FAMILY = f"""CASE WHEN startswith({ascii_lower("type")}, 'artist ') THEN 'artist'
                             WHEN startswith({ascii_lower("type")}, 'album ') THEN 'album'
                             WHEN type = '{MULTI_DISC_EXCEPTION_TYPE}' THEN 'disc' END"""

# True if discnum has more than one value, counting null as a value. Avoids a distinct aggregation.
_MIXED_DISCS = "(count(discnum) > 0 AND (count(discnum) < count(*) OR min(discnum) <> max(discnum)))"


def track_violation_conditions(conventions: Conventions) -> dict[str, str]:
    """Return the track-level SQL violation predicate for each rule. A null tag never counts as a mismatch."""
    return {
        "year_format": "length(tagyear) > 4",
        "year_missing": "tagyear IS NULL AND length(year) < 5",
        "placeholder_artist": is_in("tagalbumartist", conventions.placeholder_artists),
        "artist_untagged": "tagalbumartist IS NULL AND tagartist <> artist",
        "artist_both": "tagartist <> artist AND tagalbumartist <> artist",
        "artist_either": "tagartist <> artist OR tagalbumartist <> artist",
        "album_name": "tagalbum <> album",
        "embedded_art": "tagpicture = 1",
    }


def get_exception_flags(exceptions_df: DataFrame) -> DataFrame:
    """Return the ``artist_excused`` and ``album_excused`` flags for each ``album_path``."""
    return exceptions_df.groupBy(*columns("path AS album_path")).agg(
        *columns(
            f"bool_or({_EXCEPTION_FAMILY} = 'artist') AS artist_excused",
            f"bool_or({_EXCEPTION_FAMILY} = 'album') AS album_excused",
        )
    )


def get_multi_disc_exceptions(exceptions_df: DataFrame) -> DataFrame:
    """Return the distinct ``artist`` and ``album`` pairs that are allowed to have mixed disc numbers."""
    return (
        exceptions_df.where(f"type = '{MULTI_DISC_EXCEPTION_TYPE}'")
        .select("artist", "album")
        .distinct()
    )


def disc_tagged_albums(catalog: Catalog) -> DataFrame:
    """Return non-exempt albums that have a disc number on any track.

    Includes ``tracks``, ``tagged_tracks`` and ``disc_values``, which counts null as a distinct value.
    """
    agg_exprs = (
        "sum(count) AS tracks",
        "sum(nvl2(discnum, count, 0)) AS tagged_tracks",
        "count(*) AS disc_values",
    )
    albums_df = (
        catalog.tracks.groupBy("album_path", "artist", "album", "discnum")
        .count()
        .groupBy("album_path", "artist", "album")
        .agg(*columns(*agg_exprs))
        .where("tagged_tracks > 0")
    )
    return catalog.by_title(
        albums_df, get_multi_disc_exceptions(catalog.exceptions), "left_anti"
    ).select(albums_df.columns)


def flag_rule_violations(
    catalog: Catalog, rules: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return ``tracks``, any extra aggregates and a violation flag per tag rule for each album that has tracks.

    Exceptions are not applied. All rules are evaluated in a single aggregation.
    """
    conditions = track_violation_conditions(catalog.conventions)
    flag_exprs = {
        rule: f"count_if({condition}) > 0" for rule, condition in conditions.items()
    }
    flag_exprs["mixed_discs"] = _MIXED_DISCS
    return catalog.tracks.groupBy(*_ALBUM_GROUP_COLUMNS).agg(
        *columns(
            "count(*) AS tracks",
            *agg_exprs,
            *(f"{flag_exprs[rule]} AS {rule}" for rule in rules),
        )
    )


def flag_unexempted_violations(
    catalog: Catalog, rules: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return ``flag_rule_violations`` with the flags cleared wherever an exception applies.

    Artist and album exceptions match on path. Disc exceptions match on artist and album name, so they also cover
    reissues.
    """
    albums_df = flag_rule_violations(catalog, rules, *agg_exprs)
    output_cols = albums_df.columns
    exemption_cols = dict.fromkeys(ARTIST_RULES, "artist_excused") | {
        "album_name": "album_excused"
    }
    if exemption_cols.keys() & set(rules):
        albums_df = albums_df.join(
            get_exception_flags(catalog.exceptions_by_path), "album_path", "left"
        )
    if "mixed_discs" in rules:
        disc_exceptions_df = get_multi_disc_exceptions(catalog.exceptions).selectExpr(
            "*", "true AS disc_excused"
        )
        albums_df = catalog.by_title(albums_df, disc_exceptions_df, "left")
        exemption_cols["mixed_discs"] = "disc_excused"
    return albums_df.selectExpr(
        *(
            (
                f"{name} AND {exemption_cols[name]} IS NOT TRUE AS {name}"
                if name in exemption_cols
                else name
            )
            for name in output_cols
        )
    )


def get_album_findings(
    catalog: Catalog, rules: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Explode ``flag_unexempted_violations`` into one row per album and violated ``rule``."""
    violations_expr = true_condition_names({rule: rule for rule in rules})
    return (
        flag_unexempted_violations(catalog, rules, *agg_exprs)
        .selectExpr(f"explode({violations_expr}) AS rule", "*")
        .drop(*rules)
    )


def find_mismatched_album_tags(catalog: Catalog) -> DataFrame:
    """Count the ``tracks`` per non-exempt album and album tag value that differs from the album name."""
    mismatched_df = catalog.tracks.where(
        track_violation_conditions(catalog.conventions)["album_name"]
    )
    exempt_df = get_exception_flags(catalog.exceptions_by_path).where("album_excused")
    return (
        catalog.by_album(mismatched_df, exempt_df, "left_anti")
        .groupBy("album_path", "artist", "album", "tagalbum")
        .agg(*columns("count(*) AS tracks"))
    )


def get_all_findings(catalog: Catalog, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Return findings for ``rules``, with ``rule``, ``album_path`` and, if applicable, ``path`` and ``tag_value``."""
    return drop_album_markers(get_findings_with_album_markers(catalog, rules))


def get_findings_with_album_markers(
    catalog: Catalog, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Return ``get_all_findings`` with markers, so that findings and affected albums can be counted in one pass.

    Each violated rule and album pair has exactly one row with ``is_album`` set. For rules that can produce several
    findings per album, this is an extra marker row, which has ``is_mark`` set and is not a finding.
    """
    if unknown_rules := set(rules) - set(ALL_RULES):
        raise ValueError(
            f"unknown rules {sorted(unknown_rules)}; choose among {ALL_RULES}"
        )
    conditions = track_violation_conditions(catalog.conventions)
    null_expr = "CAST(NULL AS STRING)"
    empty_df = catalog.albums.limit(0).selectExpr(
        f"{null_expr} AS rule",
        "album_path",
        f"{null_expr} AS path",
        f"{null_expr} AS tag_value",
        _IS_ALBUM,
        "true AS is_mark",
    )
    finding_dfs = [empty_df]
    if track_conditions := {
        rule: conditions[rule] for rule in TRACK_RULES if rule in rules
    }:
        violations_df = catalog.tracks.selectExpr(
            "*", f"explode({true_condition_names(track_conditions)}) AS rule"
        )
        tag_value_expr = f"{case_when('rule', TRACK_RULES)} AS tag_value"
        finding_dfs.append(
            violations_df.selectExpr("rule", "album_path", "path", tag_value_expr)
        )
    if "album_name" in rules:
        mismatched_df = find_mismatched_album_tags(catalog)
        finding_dfs.append(
            mismatched_df.selectExpr(
                "'album_name' AS rule", "album_path", "tagalbum AS tag_value"
            )
        )
    if tag_rules := [
        rule for rule in ALL_RULES if rule in rules and rule not in IMAGE_RULES
    ]:
        marker_expr = f"{is_in('rule', [*TRACK_RULES, 'album_name'])} AS is_mark"
        finding_dfs.append(
            get_album_findings(catalog, tag_rules).selectExpr(
                "rule", "album_path", _IS_ALBUM, marker_expr
            )
        )
    if image_conditions := {
        rule: condition for rule, condition in IMAGE_RULES.items() if rule in rules
    }:
        albums_df = catalog.albums.join(catalog.image_counts, "album_path", "left")
        finding_dfs.append(
            albums_df.selectExpr(
                f"explode({true_condition_names(image_conditions)}) AS rule",
                "album_path",
                _IS_ALBUM,
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), finding_dfs
    )


def drop_album_markers(findings_df: DataFrame) -> DataFrame:
    """Drop the marker rows and columns from the output of ``get_findings_with_album_markers``."""
    return findings_df.where("is_mark IS NOT TRUE").drop("is_album", "is_mark")


class CountedFindings:
    """The output of ``get_all_findings`` with observed metrics.

    Write ``rows`` once. After that, ``totals`` is available without another pass over the data.
    """

    def __init__(self, catalog: Catalog, rules: Sequence[str] = ALL_RULES):
        self._rules = list(dict.fromkeys(rules))
        metric_exprs = (
            f"count_if(rule = '{rule}' AND {condition}) AS {rule}_{metric}"
            for rule in ALL_RULES
            for metric, condition in (
                ("findings", "is_mark IS NOT TRUE"),
                ("albums", "is_album"),
            )
        )
        self._tally = ObservedMetrics(
            get_findings_with_album_markers(catalog, rules), *metric_exprs
        )
        self.rows = drop_album_markers(self._tally.rows)

    def totals(self) -> DataFrame:
        """Return the per-rule counts of the written rows, equivalent to ``count_findings``."""
        metrics = self._tally.figures()
        rule_counts = (
            {
                "rule": rule,
                "findings": metrics[f"{rule}_findings"],
                "albums": metrics[f"{rule}_albums"],
            }
            for rule in self._rules
        )
        return create_metrics_df(
            self.rows.sparkSession,
            rule_counts,
            "rule string, findings long, albums long",
        )


def fill_missing_rule_counts(counts_df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Return one row of counts per ``rule``, filling in zeros for rules missing from ``counts_df``."""
    rule_literals = ", ".join(literal(rule) for rule in dict.fromkeys(rules))
    rules_df = counts_df.sparkSession.sql(
        f"SELECT explode(CAST(array({rule_literals}) AS ARRAY<STRING>)) AS rule"
    )
    return rules_df.join(counts_df, "rule", "left").fillna(0)


def count_findings(
    findings_df: DataFrame, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Count the ``findings`` and distinct affected ``albums`` per rule in the output of ``get_all_findings``."""
    totals_df = findings_df.groupBy("rule").agg(
        *columns("count(*) AS findings", "count(DISTINCT album_path) AS albums")
    )
    return fill_missing_rule_counts(totals_df, rules)


def build_album_scorecards(catalog: Catalog, *agg_exprs: str) -> DataFrame:
    """Return every album, with or without tracks, with its ``artist``, any extra aggregates and a flag per rule."""
    tag_rules = [rule for rule in ALL_RULES if rule not in IMAGE_RULES]
    flags_df = flag_unexempted_violations(catalog, tag_rules, *agg_exprs).drop(
        "folder_path", "artist", "album"
    )
    return (
        catalog.albums.select("album_path", "artist")
        .join(flags_df, "album_path", "left")
        .fillna(False)
        .join(catalog.image_counts, "album_path", "left")
        .selectExpr(
            "*", *(f"{condition} AS {rule}" for rule, condition in IMAGE_RULES.items())
        )
    )


def compute_rule_totals(catalog: Catalog) -> DataFrame:
    """Compute the same totals as ``count_findings`` in one pass over the tracks, without building the findings."""
    conditions = track_violation_conditions(catalog.conventions)
    count_exprs = {rule: f"count_if({conditions[rule]})" for rule in TRACK_RULES}
    count_exprs["album_name"] = "count(DISTINCT nullif(tagalbum, album))"
    album_findings_expr = case_when(
        "rule", {rule: f"{rule}_findings" for rule in count_exprs}
    )
    totals_df = (
        build_album_scorecards(
            catalog,
            *(f"{expr} AS {rule}_findings" for rule, expr in count_exprs.items()),
        )
        .selectExpr(
            "*",
            f"explode({true_condition_names({rule: rule for rule in ALL_RULES})}) AS rule",
        )
        .groupBy("rule")
        .agg(
            *columns(
                f"sum(coalesce({album_findings_expr}, 1)) AS findings",
                "count(*) AS albums",
            )
        )
    )
    return fill_missing_rule_counts(totals_df, ALL_RULES)


def artist_health(catalog: Catalog) -> DataFrame:
    """Summarize each artist: albums violating year, art and tag rules, share of clean albums, and worst album."""
    albums_df = build_album_scorecards(catalog).selectExpr(
        "artist",
        "album_path",
        *(f"{any_of(rules)} AS {group}" for group, rules in HEALTH_GROUPS.items()),
        " + ".join(f"int({rule})" for rules in HEALTH_GROUPS.values() for rule in rules)
        + " AS broken",
    )
    return albums_df.groupBy("artist").agg(
        *columns(
            "count(*) AS albums",
            *(f"count_if({group}) AS {group}_albums" for group in HEALTH_GROUPS),
            "count_if(broken = 0) / count(*) AS clean_share",
            "min_by(album_path, struct(-broken, album_path)) FILTER (WHERE broken > 0) AS worst_album",
            "bigint(max(broken)) AS worst_rules",
        )
    )


def exception_usage(catalog: Catalog, exceptions_df: DataFrame) -> DataFrame:
    """Classify each stored exception, by path and type, as ``needed``, ``unused``, ``stale`` or ``unknown_type``."""
    violations_df = materialize(
        flag_rule_violations(catalog, ("artist_either", "album_name", "mixed_discs"))
    )
    mixed_discs_df = (
        violations_df.where("mixed_discs")
        .select("artist", "album", "mixed_discs")
        .distinct()
    )
    albums_df = (
        catalog.by_title(catalog.albums, mixed_discs_df, "left")
        .join(
            violations_df.select("album_path", "artist_either", "album_name"),
            "album_path",
            "left",
        )
        .selectExpr(
            "album_path AS path",
            "true AS is_album",
            "artist_either",
            "album_name",
            "mixed_discs",
        )
    )
    needed_expr = case_when(
        _EXCEPTION_FAMILY,
        {"artist": "artist_either", "album": "album_name", "disc": "mixed_discs"},
    )
    status_expr = f"""CASE WHEN is_album IS NULL THEN 'stale'
                      WHEN {_EXCEPTION_FAMILY} IS NULL THEN 'unknown_type'
                      WHEN {needed_expr} THEN 'needed'
                      ELSE 'unused' END"""
    exception_counts_df = (
        exceptions_df.where("path IS NOT NULL AND type IS NOT NULL")
        .groupBy("path", "type")
        .agg(*columns("count(*) AS copies"))
    )
    return skew_join(
        exception_counts_df, albums_df, "path", "left", by="type"
    ).selectExpr("path", "type", "copies", f"{status_expr} AS status")
