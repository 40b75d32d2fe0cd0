"""Validate curator decisions: each must use an allowed action, match a finding, and not follow a skip."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns, is_in, case_when
from cratekeep.operators.audits import (
    MULTI_DISC_EXCEPTION_TYPE,
    REVIEW_RULES,
    fill_missing_rule_counts,
)
from cratekeep.operators.skew import skew_join

FINDING_KEY = ["rule", "album_path"]
IS_ACCEPTED = "status = 'accepted'"

_COMMON_ACTIONS = ("flag", "skip", "ignore")
_ARTIST_ACTIONS = (*_COMMON_ACTIONS, "set_artist", "set_album_artist", "rename_artist")
_ARTIST_EXCEPTION_TYPES = ("Artist DirChar", "Artist Info-AKA")

# The actions allowed for each rule, and the exception types that ``ignore`` may record.
ALLOWED_ACTIONS = {
    "artist_untagged": _ARTIST_ACTIONS,
    "artist_both": (*_ARTIST_ACTIONS, "set_both", "drop_album_artist"),
    "artist_either": (*_ARTIST_ACTIONS, "set_both", "drop_album_artist"),
    "album_name": (*_COMMON_ACTIONS, "set_album", "rename_album"),
    "mixed_discs": (*_COMMON_ACTIONS, "set_disc", "set_disc_selected", "drop_disc"),
}
EXCEPTION_TYPES = {
    "artist_untagged": _ARTIST_EXCEPTION_TYPES,
    "artist_both": (*_ARTIST_EXCEPTION_TYPES, "Artist Mix"),
    "artist_either": (*_ARTIST_EXCEPTION_TYPES, "Artist Mix"),
    "album_name": ("Album DirChars", "Album ExtraInfo"),
    "mixed_discs": (MULTI_DISC_EXCEPTION_TYPE,),
}

_IS_ALLOWED_ACTION = case_when(
    "rule",
    {
        rule: f"if(action = 'ignore', {is_in('value', EXCEPTION_TYPES[rule])}, {is_in('action', actions)})"
        for rule, actions in ALLOWED_ACTIONS.items()
    },
)
IS_VALID = f"({_IS_ALLOWED_ACTION} IS TRUE)"

STATE_SCHEMA = (
    "rule string, album_path string, decisions bigint, cut_off bigint, "
    "last_seq bigint, last_action string, exception_type string, flagged boolean"
)


def classify_decisions(decisions: DataFrame, findings: DataFrame) -> DataFrame:
    """Join each decision to its finding and assign a status.

    The status is the first match of ``invalid``, ``no_finding``, ``after_skip`` and ``accepted``.
    """
    first_skips = (
        decisions.where("action = 'skip'")
        .groupBy(*FINDING_KEY)
        .agg(*columns("min(seq) AS first_skip"))
    )
    findings_with_skips = findings.join(first_skips, FINDING_KEY, "left").selectExpr(
        "*", "true AS is_finding"
    )
    status = f"""CASE WHEN NOT {IS_VALID} THEN 'invalid'
                      WHEN is_finding IS NULL THEN 'no_finding'
                      WHEN seq > first_skip THEN 'after_skip'
                      ELSE 'accepted' END"""
    classified = skew_join(
        decisions, findings_with_skips, FINDING_KEY, "left", by="seq"
    ).selectExpr("*", f"{status} AS status")
    return classified.drop("is_finding", "first_skip")


def to_rejects(classified: DataFrame, reason_expr: str) -> DataFrame:
    """Select the original decision columns and add a ``reason`` column computed from ``reason_expr``."""
    return classified.selectExpr(
        "seq",
        *FINDING_KEY,
        "action",
        "value",
        "selection",
        "note",
        f"{reason_expr} AS reason",
    )


def get_rejected_decisions(classified: DataFrame) -> DataFrame:
    """Return the classified decisions that were not accepted, with their status as the rejection reason."""
    return to_rejects(classified.where(f"NOT {IS_ACCEPTED}"), "status")


def get_pending_findings(findings: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the findings that have no accepted decision."""
    return findings.join(
        classified.where(IS_ACCEPTED).select(*FINDING_KEY).distinct(),
        FINDING_KEY,
        "left_anti",
    )


def compute_finding_states(classified: DataFrame) -> DataFrame:
    """Aggregate accepted decisions into one state row per finding; ``cut_off`` counts decisions after a skip."""
    accepted_filter = f"FILTER (WHERE {IS_ACCEPTED})"
    return (
        classified.where("status IN ('accepted', 'after_skip')")
        .groupBy(*FINDING_KEY)
        .agg(
            *columns(
                f"count(*) {accepted_filter} AS decisions",
                "count_if(status = 'after_skip') AS cut_off",
                f"max(seq) {accepted_filter} AS last_seq",
                f"max_by(action, seq) {accepted_filter} AS last_action",
                f"max_by(value, seq) FILTER (WHERE {IS_ACCEPTED} AND action = 'ignore') AS exception_type",
                f"bool_or(action = 'flag') {accepted_filter} AS flagged",
            )
        )
    )


def summarize_backlog(findings: DataFrame, classified: DataFrame) -> DataFrame:
    """Count the findings per rule that were ignored, acted on, flagged or skipped, or are still pending."""
    handling = """CASE WHEN bool_or(action = 'ignore') THEN 'ignored'
                       WHEN bool_or(action NOT IN ('flag', 'skip')) THEN 'acted'
                       WHEN bool_or(action = 'flag') THEN 'flagged'
                       ELSE 'skipped' END AS handling"""
    handled_findings = (
        classified.where(IS_ACCEPTED).groupBy(*FINDING_KEY).agg(*columns(handling))
    )
    counts = (
        findings.join(handled_findings, FINDING_KEY, "left")
        .groupBy("rule")
        .agg(
            *columns(
                "count(*) AS findings",
                *(
                    f"count_if(handling = '{outcome}') AS {outcome}"
                    for outcome in ("ignored", "acted", "flagged", "skipped")
                ),
                "count_if(handling IS NULL) AS pending",
                "sum(if(handling IS NULL, tracks, 0)) AS pending_tracks",
            )
        )
    )
    return fill_missing_rule_counts(counts, REVIEW_RULES)
