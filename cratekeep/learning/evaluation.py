"""Train/test splitting and model evaluation metrics."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import is_in


def split(key: str, test_digits: str, unlabelled_split: str) -> str:
    """Assign a row to ``test`` if its key's SHA-256 starts with one of ``test_digits``, otherwise to ``train``.

    Rows with a null ``actual`` go to ``unlabelled_split``. Hashing keeps splits stable across runs as the data grows.
    """
    is_test = is_in(f"left(sha2({key}, 256), 1)", test_digits)
    return f"CASE WHEN actual IS NULL THEN '{unlabelled_split}' WHEN {is_test} THEN 'test' ELSE 'train' END"


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's row count, accuracy and mean confidence."""
    return predictions.where("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "try_divide(count_if(predicted = actual), count(*)) AS accuracy",
        "avg(confidence) AS mean_confidence",
    )


def compute_relative_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's row count and its median and 90th percentile relative error."""
    error = "abs(predicted - actual) / actual"
    return predictions.where("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        f"percentile_approx({error}, 0.5) AS median_error",
        f"percentile_approx({error}, 0.9) AS p90_error",
    )
