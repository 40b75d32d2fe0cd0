"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.llm.phrase_counts import ChunkDictionary
from cratekeep.llm.scratch import stored
from cratekeep.operators.skew import skew_join

# Scores are the ratio of observed to expected occurrences, in thousandths.
SCALE = 1000

# Merge fan-in: the maximum number of top-k lists that one task merges for a language.
_TOP_K_BUCKETS = 32


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    A phrase that occurs ``a`` times among ``n`` words can be split into two parts that occur ``l`` and ``r`` times.
    Its ``score`` is the minimum of ``floor(SCALE * a * n / (l * r))`` over all splits, computed exactly; ties go to
    the first split. A phrase is dropped if a longer frequent phrase contains it and accounts for at least
    ``absorbed_percent`` percent of its occurrences.

    A-Z are lowercased, and phrases never span a line break or any of ``.,;:!?``. Null text is treated as empty, a null
    language as ``und``, and other columns are ignored. Duplicate rows are counted each time, and empty input produces
    no rows. Each text is parsed by a single task, so a very long one needs about 20 times its size in memory.
    """
    dictionary = ChunkDictionary.parse(docs, window=max_words - 1)
    return score_phrases(
        dictionary.frequent_phrases(min_count),
        dictionary.word_totals(),
        absorbed_percent,
    )


def score_phrases(
    frequent_phrases: DataFrame, word_totals: DataFrame, absorbed_percent: int = 100
) -> DataFrame:
    """Compute the result of ``mine_collocations`` from the tables of a ``ChunkDictionary``.

    Relies on the Apriori property: every part of a frequent phrase is also frequent.
    """
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size))"
    phrase_parts = (
        frequent_phrases.where("size > 1")
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "size",
            "explode(sequence(1, size - 1)) AS cut",
        )
        .selectExpr(
            "lang", "phrase", "a", "cut", f"posexplode({parts_expr}) AS (side, part)"
        )
    )
    count_lookup = frequent_phrases.selectExpr("lang", "phrase AS part", "count")
    part_counts = stored(
        skew_join(phrase_parts, count_lookup, ["lang", "part"], by="phrase")
    )

    # A phrase that subsumes another contains a one-word extension of it that is at least as frequent, so checking
    # the two-way splits finds every subsumed phrase.
    subsumed = (
        part_counts.where(f"100 * a >= {absorbed_percent} * count")
        .selectExpr("lang", "part AS phrase")
        .distinct()
    )
    splits = part_counts.groupBy("lang", "phrase", "a", "cut").agg(
        *columns(
            "max(count) FILTER (WHERE side = 0) AS l",
            "max(count) FILTER (WHERE side = 1) AS r",
        )
    )
    score_expr = f"{SCALE} * {_to_decimal('a')} * {_to_decimal('n')} DIV ({_to_decimal('l')} * {_to_decimal('r')})"
    return (
        skew_join(splits, stored(word_totals), "lang", by="phrase")
        .groupBy("lang", "phrase")
        .agg(
            *columns(f"min(struct({score_expr} AS score, cut, a, l, r, n)) AS weakest")
        )
        .join(subsumed, ["lang", "phrase"], "left_anti")
        .select(
            "lang",
            "phrase",
            *(f"weakest.{name}" for name in ("a", "l", "r", "n", "score")),
        )
    )


def top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows of ``mine_collocations`` per language, with their ``rank``.

    Rows are ranked by score, then count, then the phrase's byte order. Each language is first ranked within
    independent hash buckets, and the top rows of the buckets are then merged in successive rounds.
    """
    num_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_by = "ORDER BY score DESC, a DESC, phrase"
    while num_buckets > 1:
        bucket_rank = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {num_buckets}) {order_by})"
        scored = (
            scored.selectExpr("*", f"{bucket_rank} AS rank")
            .where(f"rank <= {top_k}")
            .drop("rank")
        )
        num_buckets = -(-num_buckets // _TOP_K_BUCKETS)
    final_rank = f"bigint(row_number() OVER (PARTITION BY lang {order_by})) AS rank"
    return scored.selectExpr("lang", final_rank, "* EXCEPT (lang)").where(
        f"rank <= {top_k}"
    )


def _to_decimal(column: str) -> str:
    """Return SQL that casts a count to decimal, so that products are exact up to 38 digits."""
    return f"CAST({column} AS DECIMAL(19, 0))"
