"""Jobs that train a model, save it with its predictions and evaluation metrics, and return the predictions.

Pass the ``out_dir`` of an earlier run as ``model_dir`` to reuse its model instead of training a new one.
"""

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.learning import actions, bitrates, durations, evaluation, genres
from cratekeep.operators.library import Library
from cratekeep.sources.snapshots import open_snapshot, publish
from cratekeep.sources.storage import escape_glob_path
from cratekeep.sources.workspace import materialize


def learn_review_actions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict an action for every finding, based on curators' decisions on similar findings."""
    library = Library.open(spark, data_dir, conventions)
    findings = materialize(
        actions.build_examples(library, library.tables["review_decisions"])
    )
    with publish(spark, out_dir) as writer:
        if model_dir:
            snapshot = open_snapshot(spark, model_dir)
            tree_path, rules = snapshot.attachment("tree"), snapshot["trained_rules"]
            model = (
                DecisionTreeClassificationModel.load(escape_glob_path(tree_path))
                if tree_path
                else None
            )
        else:
            model, rules = actions.fit(findings), actions.get_trained_rules(findings)
        if model is not None:
            model.save(writer.attach("tree"))
        predictions = writer.save(
            "predictions", actions.predict(model, rules, findings)
        )
        writer.save_all(
            trained_rules=rules, quality=evaluation.compute_accuracy(predictions)
        )
    return predictions


def learn_missing_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a genre for every album, training on the albums that have a genre tag."""
    tracks = materialize(
        genres.extract_track_features(Library.open(spark, data_dir, conventions))
    )
    albums = materialize(genres.get_album_genres(tracks))
    tokens = materialize(genres.get_album_tokens(tracks))
    model = open_snapshot(spark, model_dir) if model_dir else genres.fit(albums, tokens)
    with publish(spark, out_dir) as writer:
        writer.save_all(
            token_weights=model["token_weights"], genre_weights=model["genre_weights"]
        )
        predicted = genres.predict(
            writer["token_weights"], writer["genre_weights"], albums, tokens
        )
        predictions = writer.save("predictions", predicted)
        writer.save("quality", evaluation.compute_accuracy(predictions))
    return predictions


def learn_missing_durations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate every track's duration from its file size, so duration profiles can include tracks without one."""
    tracks = materialize(durations.examples(Library.open(spark, data_dir, conventions)))
    with publish(spark, out_dir) as writer:
        rates = writer.save(
            "rates",
            (
                open_snapshot(spark, model_dir)["rates"]
                if model_dir
                else durations.fit(tracks)
            ),
        )
        predictions = writer.save("predictions", durations.predict(rates, tracks))
        writer.save("quality", evaluation.compute_relative_error(predictions))
    return predictions


def learn_bitrate_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign every track to a bitrate tier learned for its audio format, to identify low-quality rips."""
    rates = materialize(
        bitrates.compute_bitrates(Library.open(spark, data_dir, conventions))
    )
    with publish(spark, out_dir) as writer:
        tiers = writer.save(
            "tiers",
            (
                open_snapshot(spark, model_dir)["tiers"]
                if model_dir
                else bitrates.fit(rates)
            ),
        )
    return bitrates.assign_tiers(tiers, rates)
