"""Predict the curator action for an audit finding with a decision tree trained on tag error features.

All features are binary, so the tree does not sample split points and is deterministic under
any partitioning. It can also be interpreted as the rules that curators follow.
"""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cratekeep.functions.sql import columns, literal, case_when
from cratekeep.functions.tags import (
    FOLDER_COLUMNS,
    TAG_COLUMNS,
    mismatch_cause,
    parse_tag_number,
)
from cratekeep.learning.evaluation import split
from cratekeep.operators import audits
from cratekeep.operators.decisions import (
    IS_ACCEPTED,
    FINDING_KEY,
    ALLOWED_ACTIONS,
    classify_decisions,
)
from cratekeep.operators.library import Catalog
from cratekeep.sources.workspace import materialize

ACTIONS = sorted({action for actions in ALLOWED_ACTIONS.values() for action in actions})

_TAG_STATES = (
    "missing",
    "equal",
    "dirchar",
    "spacing",
    "case",
    "extra",
    "shorter",
    "other",
)


def build_examples(catalog: Catalog, decisions: DataFrame) -> DataFrame:
    """Return each finding with its ``features``, its ``split`` and the first accepted action as label ``actual``."""
    state_exprs = [
        f"""CASE WHEN {TAG_COLUMNS[key]} IS NULL THEN 'missing'
                 WHEN {TAG_COLUMNS[key]} = {name} THEN 'equal'
                 ELSE {mismatch_cause(TAG_COLUMNS[key], name)} END AS {key}_state"""
        for key, name in FOLDER_COLUMNS.items()
    ]
    enriched_catalog = catalog.with_tracks(catalog.tracks.selectExpr("*", *state_exprs))
    feature_exprs = _album_boolean_features(catalog)
    feature_array = f"array({', '.join(f'double(({expr}) IS TRUE)' for expr in feature_exprs.values())}) AS answers"
    findings = materialize(
        audits.get_album_findings(enriched_catalog, audits.REVIEW_RULES, feature_array)
    )
    first_actions = (
        classify_decisions(decisions, findings.select(*FINDING_KEY))
        .where(IS_ACCEPTED)
        .groupBy(*FINDING_KEY)
        .agg(*columns("min_by(action, seq) AS actual"))
    )
    rule_one_hot = ", ".join(f"double(rule = '{rule}')" for rule in ALLOWED_ACTIONS)
    attrs = [
        {"idx": index, "name": name}
        for index, name in enumerate([*ALLOWED_ACTIONS, *feature_exprs])
    ]
    features = array_to_vector(F.expr(f"concat(array({rule_one_hot}), answers)"))
    return findings.join(first_actions, FINDING_KEY, "left").select(
        *FINDING_KEY,
        F.expr(f"{split('album_path', '012', 'pending')} AS split"),
        "actual",
        features.alias(
            "features",
            metadata={"ml_attr": {"attrs": {"binary": attrs}, "num_attrs": len(attrs)}},
        ),
    )


def fit(examples: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree on the train split from ``build_examples``. Return None if that split is empty."""
    train_df = examples.where("split = 'train'")
    if train_df.isEmpty():
        return None
    label = F.expr(
        case_when(
            "actual", {action: f"{index}D" for index, action in enumerate(ACTIONS)}
        )
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": ACTIONS}}
    tree = DecisionTreeClassifier(
        impurity="entropy", maxDepth=10, minInstancesPerNode=4
    )
    return tree.fit(
        train_df.select("features", label.alias("label", metadata=label_metadata))
    )


def get_trained_rules(examples: DataFrame) -> DataFrame:
    """Return the distinct rules in the train split."""
    return examples.where("split = 'train'").select("rule").distinct()


def predict(
    model: DecisionTreeClassificationModel | None,
    trained_rules: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Predict each finding's most probable allowed action, or ``skip`` with zero confidence for untrained rules."""
    passthrough_cols = (*FINDING_KEY, "split", "actual")
    if model is None:
        return findings.selectExpr(
            *passthrough_cols, "'skip' AS predicted", "0D AS confidence"
        )

    def argmax(allowed: tuple[str, ...]) -> str:
        candidates = (
            f"struct(chances[{ACTIONS.index(a)}] AS chance, {literal(a)} AS action)"
            for a in allowed
        )
        return f"greatest({', '.join(candidates)})"

    rule_lookup = trained_rules.selectExpr("rule", "true AS trained")
    return (
        model.transform(findings)
        .withColumn("chances", vector_to_array("probability"))
        .join(
            broadcast(rule_lookup), "rule", "left"
        )  # Small enough to broadcast: one row per rule.
        .selectExpr(
            "*",
            f"{case_when('rule', {rule: argmax(allowed) for rule, allowed in ALLOWED_ACTIONS.items()})} AS best",
        )
        .selectExpr(
            *passthrough_cols,
            "if(trained, best.action, 'skip') AS predicted",
            "if(trained, best.chance, 0D) AS confidence",
        )
    )


def _album_boolean_features(catalog: Catalog) -> dict[str, str]:
    """Return boolean aggregate expressions over an album's tracks, keyed by feature name."""
    track_conditions = {
        f"{key}_{state}": f"{key}_state = '{state}'"
        for key in FOLDER_COLUMNS
        for state in _TAG_STATES
    }
    track_conditions |= {
        "artist_misspelt": "artist_state = 'other' AND levenshtein(tagartist, artist, 3) > 0",
        "artist_within_tag": "contains(tagartist, artist)",
        "artist_tags_agree": "tagartist = tagalbumartist",
        "placeholder": audits.track_violation_conditions(catalog.conventions)[
            "placeholder_artist"
        ],
        "disc_missing": "discnum IS NULL",
        "disc_zero": "discnum = '0'",
        "disc_with_total": "contains(discnum, '/')",
    }
    disc = f"nullif({parse_tag_number('discnum')}, 0)"
    return {
        name: f"bool_or({condition})" for name, condition in track_conditions.items()
    } | {
        "several_artists": "min(xxhash64(tagartist)) <> max(xxhash64(tagartist))",
        "several_albums": "min(xxhash64(tagalbum)) <> max(xxhash64(tagalbum))",
        "several_discs": f"min({disc}) <> max({disc})",
        "disc_folder": "album_path <> folder_path",
    }
