"""Predict an album's genre with naive Bayes over its tracks' words, artists, composers and durations.

Genres are free text and the vocabulary grows with the library, so the model is stored as a joinable table of token
weights rather than a matrix that has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc

from cratekeep.functions.sql import columns
from cratekeep.functions.text import ascii_lower, extract_year_string
from cratekeep.learning.evaluation import split
from cratekeep.operators.library import Library
from cratekeep.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from cratekeep.sources.workspace import materialize

# Dirichlet smoothing: pseudo-counts added to each genre, distributed by library-wide token frequency.
SMOOTHING = 2000

# Maximum total number of weights to broadcast for the hottest tokens. The remaining tokens use a shuffle join.
BROADCAST_WEIGHTS = 500_000

# Weights are fixed-point integers (millionths), so their sums do not depend on the order of addition.
_SCALE = 1_000_000


def extract_track_features(library: Library) -> DataFrame:
    """Return ``album_path``, the normalized ``genre`` and ``tokens`` per track. No token leaks the genre tag."""
    title_text = ascii_lower("concat_ws(' ', tagname, album)")
    metadata_tokens = [
        "concat('artist ', artist)",
        "concat('artist ', tagartist)",
        "concat('composer ', composer)",
        f"concat('decade ', left({extract_year_string('year')}, 3))",
        "concat('length ', floor(2 * log2(duration_s)))",
        "concat('keys ', other_keys)",
    ]
    other_keys = "array_join(sort_array(array_remove(map_keys(tags), 'genre')), ',') AS other_keys"
    return library.tracks_with(other_keys).selectExpr(
        "album_path",
        f"nullif({ascii_lower('trim(genre)')}, '') AS genre",
        f"concat(split({title_text}, ' '), array({', '.join(metadata_tokens)})) AS tokens",
    )


def get_album_genres(tracks: DataFrame) -> DataFrame:
    """Return each album's dataset ``split`` and, as ``actual``, the most frequent genre among its tracks."""
    return (
        tracks.groupBy("album_path", "genre")
        .count()
        .groupBy("album_path")
        .agg(*columns("min_by(genre, struct(genre IS NULL, -count, genre)) AS actual"))
        .selectExpr(
            "album_path", f"{split('album_path', '012', 'missing')} AS split", "actual"
        )
    )


def get_album_tokens(tracks: DataFrame) -> DataFrame:
    """Return the distinct tokens of each album.

    Rows are partitioned by album, with hot albums salted, so partial aggregation per album reduces the data early.
    """
    hot_keys = HotKeys.of(tracks, "album_path", weight="size(tokens)")
    return (
        hot_keys.with_slices(tracks, ["album_path"])
        .selectExpr("album_path", "_slices", "explode(tokens) AS token")
        .where("token <> ''")
        .selectExpr("album_path", "token", "pmod(hash(token), _slices) AS _slice")
        .repartition(get_shuffle_partitions(tracks), "album_path", "_slice")
        .distinct()
        .drop("_slice")
    )


def fit(albums: DataFrame, tokens: DataFrame) -> dict[str, DataFrame]:
    """Fit the model on the training split and return its ``token_weights`` and ``genre_weights`` tables."""
    train = albums.where("split = 'train'").selectExpr("album_path", "actual AS genre")
    counts = materialize(
        skew_join(tokens, train, "album_path", by="token")
        .groupBy("token", "genre")
        .count()
    )
    token_totals = counts.groupBy("token").agg(*columns("sum(count) AS token_total"))
    log_lift = f"log1p(count / ({SMOOTHING} * token_total / all_tokens))"
    token_weights = (
        skew_join(counts, token_totals, "token", by="genre")
        .withColumn("all_tokens", counts.agg(F.sum("count")).scalar())
        .selectExpr("token", "genre", f"bigint({_SCALE} * {log_lift}) AS weight")
    )
    genre_weights = (
        train.groupBy("genre")
        .agg(*columns("count(*) AS albums"))
        .join(
            counts.groupBy("genre").agg(*columns("sum(count) AS genre_total")), "genre"
        )
        .selectExpr(
            "genre",
            "albums",
            f"bigint({_SCALE} * ln(albums)) AS prior",
            f"bigint({_SCALE} * ln({SMOOTHING} / (genre_total + {SMOOTHING}))) AS per_token",
        )
    )
    return {"token_weights": token_weights, "genre_weights": genre_weights}


def sum_album_token_weights(token_weights: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the total token ``weight`` and the number of matching tokens (``hits``) per album and genre.

    Each album token joins to one weight vector, so a common token fans out to its album count times nearly all genres.
    The vectors of these tokens are broadcast and summed within the album's partitions. The remaining tokens use a
    shuffle join, salted according to the number of weights they produce.
    """
    vectors = materialize(
        token_weights.groupBy("token")
        .agg(*columns("collect_list(struct(genre, weight)) AS vector"))
        .join(tokens.groupBy("token").count(), "token")
        .selectExpr("token", "vector", "count * size(vector) AS load")
    )
    max_vector_size = vectors.selectExpr("coalesce(max(size(vector)), 1)").first()[0]
    top_vectors = vectors.orderBy(desc("load"), "token").limit(
        BROADCAST_WEIGHTS // max_vector_size
    )
    common_vectors = broadcast(materialize(top_vectors))
    rare_tokens, rare_vectors = (
        df.join(common_vectors, "token", "left_anti") for df in (tokens, vectors)
    )
    hot_keys = HotKeys.of(rare_vectors, "token", weight="load")
    rare_matches = hot_keys.join(
        rare_tokens, rare_vectors, "token", by="album_path", expanding=True
    )
    matches = (
        tokens.join(common_vectors, "token")
        .unionByName(rare_matches)
        .selectExpr("album_path", "inline(vector)")
    )
    return matches.groupBy("album_path", "genre").agg(
        *columns("sum(weight) AS weight", "count(*) AS hits")
    )


def predict(
    token_weights: DataFrame,
    genre_weights: DataFrame,
    albums: DataFrame,
    tokens: DataFrame,
) -> DataFrame:
    """Predict each album's genre, falling back to the most frequent genre with confidence 0 if no token is known."""
    weight_sums = materialize(sum_album_token_weights(token_weights, tokens))
    album_window = "OVER (PARTITION BY album_path)"
    # Tokens are not independent, so apply temperature scaling before converting scores to probabilities.
    unnormalized_prob = f"bigint({_SCALE} * exp((score - max(score) {album_window}) / {_SCALE} / sqrt(known)))"
    top_genres = (
        skew_join(weight_sums, genre_weights, "genre", by="album_path")
        .selectExpr("*", f"max(hits) {album_window} AS known")
        .selectExpr("*", "prior + weight + known * per_token AS score")
        .selectExpr("*", f"{unnormalized_prob} AS chance")
        .groupBy("album_path")
        .agg(
            *columns(
                "min_by(genre, struct(-score, genre)) AS genre",
                "max(chance) / sum(chance) AS confidence",
            )
        )
    )
    fallback_genre = genre_weights.selectExpr(
        "min_by(genre, struct(-albums, genre))"
    ).scalar()
    return (
        albums.join(top_genres, "album_path", "left")
        .withColumn("predicted", coalesce("genre", fallback_genre))
        .selectExpr(
            *albums.columns,
            "predicted",
            "if(predicted IS NULL, NULL, coalesce(confidence, 0)) AS confidence",
        )
    )
