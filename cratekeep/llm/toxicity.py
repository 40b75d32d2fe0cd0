"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

Abusive language varies across languages and communities, so the lexicon combines a short built-in list with words and
stems learned from the labels. The trees are fitted on term densities computed with out-of-fold lexicon weights;
otherwise target leakage would make them rely on the learned terms far more than is justified on unseen text.

A learned term such as "trash" may have a harmless meaning that never appears in the labelled data. If it is a text's
only hit and is neither obfuscated nor near a second-person word, it is excluded from the densities and becomes a
separate feature. Such a text then scores as toxic only if the labels show that a single word can be enough.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cratekeep.functions.sql import is_in
from cratekeep.llm import batches
from cratekeep.llm.batches import TokenizedTexts
from cratekeep.llm.corpus import MAX_TRAINING_ROWS, TRAINING_TASKS, sample_labelled_docs
from cratekeep.sources.workspace import materialize

# Common English insults and profanity, excluding words that also have a harmless everyday meaning.
INSULTS = """asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile loser losers moron morons shit
    stupid""".split()

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your you're yours yourself u ur du dich dir dein deine tu toi vous votre tú usted eres".split()

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WORDS = 5
NUM_FOLDS = 5

# A term's weight is the toxic fraction of the documents containing it, smoothed with this clean pseudo-count.
CLEAN_PRIOR = 2

# Listed insults also get this toxic pseudo-count, so enough clean training documents can override the list.
INSULT_PRIOR = 40

# Minimum weights of the three nested lexicons used for the density features.
WEIGHT_THRESHOLDS = (0.55, 0.75, 0.9)

_SIGNIFICANCE_THRESHOLD = 8
_EDGE_PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&|_-¡¿«»“”„…"
_COUNTED_CHARACTERS = (string.ascii_uppercase, string.punctuation, "!?")
_OBFUSCATION_PATTERN = r"[a-z][013457@$!*._]+[a-z]|^[013457@$][a-z]{2}"
_DEOBFUSCATION_TABLE = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("*._"))
_TERM_COUNT_COLUMNS = [
    f"{kind}_{fold}" for kind in ("clean", "toxic") for fold in range(NUM_FOLDS)
]


@dataclass(frozen=True)
class Lexicon:
    """Listed ``insults`` and learned ``terms``, with a row of ``weights`` per held-out fold and a last for all data.

    An insult that occurs in the training data is among the terms and uses its learned weight; otherwise it weighs 1.
    """

    insults: Sequence[str]
    terms: pa.StringArray
    weights: np.ndarray

    def features(
        self, texts: pa.StringArray, folds: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return each text's feature vector, using out-of-fold weights if ``folds`` is given, else the last row."""
        words = TokenizedTexts(texts)
        normalized, obfuscated = _normalize_spellings(words.vocabulary)
        padded_weights = np.pad(self.weights, ((0, 0), (0, 1)))
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _extract_terms(normalized)
        ]
        learned_weights = np.maximum.reduce(
            [padded_weights[:, index] for index in term_indices]
        )
        is_insult = words.where(
            pc.is_in(normalized, pa.array(self.insults, pa.string()))
        )
        is_unseen_insult = is_insult & (term_indices[0] < 0)[words.ids]
        weights = np.where(
            is_unseen_insult,
            1.0,
            learned_weights[-1 if folds is None else folds[words.owner], words.ids],
        )
        is_hit = weights >= WEIGHT_THRESHOLDS[0]
        is_second_person = words.where(pc.is_in(normalized, pa.array(SECOND_PERSON)))
        is_obfuscated = words.where(obfuscated)

        proximity = _second_person_proximity(
            words, np.flatnonzero(is_hit), is_second_person
        )
        is_isolated = (
            (words.count(is_hit) == 1)
            & (words.count(is_hit & (is_insult | is_obfuscated)) == 0)
            & (proximity == 0)
        )
        hit_counts = [
            words.count(weights >= threshold) * ~is_isolated
            for threshold in WEIGHT_THRESHOLDS
        ]
        word_features = [
            *hit_counts,
            words.count(is_insult & is_hit),
            words.count(is_second_person),
            proximity,
            words.count(words.where(pc.utf8_is_upper(words.vocabulary))),
            words.count(is_obfuscated),
            words.count(is_obfuscated & is_hit),
        ]
        histograms = words.byte_histograms()
        byte_features = [
            histograms[:, list(char_class.encode())].sum(1)
            for char_class in _COUNTED_CHARACTERS
        ]
        matrix = np.column_stack(
            [
                *(count / np.maximum(words.counts, 1) for count in word_features),
                *(count / histograms.sum(1) for count in byte_features),
                *hit_counts,
                np.bincount(words.owner[is_hit], weights[is_hit], len(texts))
                * is_isolated,
            ]
        )
        return batches.to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If the training data lacked either class, it has no trees and every text gets ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and a toxicity probability ``score`` for every input row, including duplicates.

        The score depends only on the text, which is never truncated. A null or empty text is scored as having no
        features. Each text is processed by a single task, so a very long one needs about 20 times its size in memory.
        Other columns are ignored.
        """
        keep = [name for name in keep if name != "score"]
        if self.trees is None:
            return docs.select(*keep, lit(self.base_rate).alias("score"))
        lexicon = self.lexicon
        features_df = batches.map_texts(
            docs,
            lambda texts: [lexicon.features(texts)],
            "_features array<double>",
            keep,
        )
        return self.calibration.transform(
            _add_raw_scores(self.trees, features_df)
        ).select(*keep, "score")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 15,
    depth: int = 3,
    insults: Sequence[str] = tuple(INSULTS),
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The lexicon contains every predictive term in that sample. One fold is held out from the trees for calibration.
    """
    examples_df = materialize(
        _deduplicate_and_assign_folds(sample_labelled_docs(docs, labels, max_rows))
    )
    class_counts = dict(examples_df.groupBy("label").count().take(2))
    if len(class_counts) < 2:
        return ToxicityModel(float(1 in class_counts))
    lexicon = _learn_lexicon(examples_df, insults)

    def compute_oof_features(record_batches):
        for batch, texts in batches.iter_slices(record_batches):
            yield batch["label"], batch["fold"], lexicon.features(
                texts, batch["fold"].to_numpy()
            )

    features_df = materialize(
        batches.map_batches(
            examples_df,
            compute_oof_features,
            "label double, fold int, _features array<double>",
        )
    )
    features_df = features_df.coalesce(TRAINING_TASKS)
    # In small samples, some writing style always correlates with toxicity by chance, so require a significant gain.
    gbt = GBTClassifier(
        featuresCol="_vector", maxIter=trees, maxDepth=depth, maxBins=160, seed=0
    )
    gbt.setMinInstancesPerNode(isqrt(min(class_counts.values()))).setMinInfoGain(
        _SIGNIFICANCE_THRESHOLD / sum(class_counts.values())
    )
    gbt_model = gbt.fit(
        features_df.where(f"fold < {NUM_FOLDS - 1}").withColumn(
            "_vector", array_to_vector("_features")
        )
    )
    gbt_model.setProbabilityCol("_probability").setRawPredictionCol(
        ""
    ).setPredictionCol("")

    # A few points on the identity line act as a prior, leaving scores unchanged where calibration data is sparse.
    prior_df = docs.sparkSession.range(41, numPartitions=1).selectExpr(
        "id / 40 AS label", "id / 40 AS _raw"
    )
    holdout_df = _add_raw_scores(
        gbt_model, features_df.where(f"fold = {NUM_FOLDS - 1}")
    ).select("label", "_raw")
    calibration = IsotonicRegression(featuresCol="_raw", predictionCol="score").fit(
        holdout_df.unionByName(prior_df)
    )
    final_lexicon = replace(lexicon, weights=lexicon.weights[-1:])
    return ToxicityModel(
        class_counts[1] / sum(class_counts.values()),
        final_lexicon,
        gbt_model,
        calibration,
    )


def _add_raw_scores(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    scored_df = trees.transform(
        features_df.withColumn("_vector", array_to_vector("_features"))
    )
    return scored_df.withColumn("_raw", vector_to_array("_probability")[1])


def _deduplicate_and_assign_folds(sample_df: DataFrame) -> DataFrame:
    """Return ``label``, ``fold`` and ``text`` for one document per label and MinHash value (``family``).

    Near-duplicates usually share their MinHash and so count once; otherwise all their rare words would look predictive.
    """

    def compute_min_hashes(texts):
        words = TokenizedTexts(texts)
        shingles = batches.window_hashes(
            batches.hash_strings(words.vocabulary)[words.ids], 5
        )
        is_full_window = words.starts_window(5)
        min_hashes = batches.hash_strings(texts)
        np.minimum.at(min_hashes, words.owner[is_full_window], shingles[is_full_window])
        return [min_hashes.view(np.int64)]

    return (
        batches.map_texts(
            sample_df, compute_min_hashes, "family long", ("label", "text")
        )
        .groupBy("label", "family")
        .agg(F.max("text").alias("text"))
        .selectExpr("label", f"int(pmod(family, {NUM_FOLDS})) AS fold", "text")
    )


def _learn_lexicon(examples_df: DataFrame, insults: Sequence[str]) -> Lexicon:
    """Learn the predictive terms. Row ``f`` of the weights excludes fold ``f``, and the last row uses all folds."""

    def count_terms(record_batches):
        for batch, texts in batches.iter_slices(record_batches):
            words = TokenizedTexts(texts)
            encoded = pa.concat_arrays(
                _extract_terms(_normalize_spellings(words.vocabulary)[0])
            ).dictionary_encode()
            word_terms = (
                encoded.indices.to_numpy()
                .astype(np.int64)
                .reshape(len(STEM_LENGTHS) + 1, -1)[:, words.ids]
            )
            term_idx, text_idx = np.divmod(
                batches.distinct((word_terms * len(texts) + words.owner).ravel()),
                len(texts),
            )
            col_idx = (
                batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
            )[text_idx]
            num_terms = len(encoded.dictionary)
            yield encoded.dictionary, *(
                np.bincount(term_idx[col_idx == i], minlength=num_terms)
                for i in range(2 * NUM_FOLDS)
            )

    clean_sum, toxic_sum = (
        " + ".join(names)
        for names in (_TERM_COUNT_COLUMNS[:NUM_FOLDS], _TERM_COUNT_COLUMNS[NUM_FOLDS:])
    )
    held_out = [
        *((f"clean_{fold}", f"toxic_{fold}") for fold in range(NUM_FOLDS)),
        ("0", "0"),
    ]
    toxic_sum += f" + if({is_in('term', insults)}, {INSULT_PRIOR}, 0)"
    weights_sql = ", ".join(
        f"({toxic_sum} - {t}) / ({toxic_sum} - {t} + {clean_sum} - {c} + {CLEAN_PRIOR})"
        for c, t in held_out
    )
    term_rows = list(
        batches.map_batches(
            examples_df,
            count_terms,
            ", ".join(["term string", *(f"{n} int" for n in _TERM_COUNT_COLUMNS)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS))
        .selectExpr("term", f"array({weights_sql}) AS weights")
        .where(
            f"term <> '' AND array_max(weights) >= {WEIGHT_THRESHOLDS[0]} OR {is_in('term', insults)}"
        )
        .transform(materialize)
        .toLocalIterator(prefetchPartitions=True)
    )
    weights = np.array([row.weights for row in term_rows]).reshape(-1, NUM_FOLDS + 1).T
    return Lexicon(
        tuple(insults), pa.array([row.term for row in term_rows], pa.string()), weights
    )


def _normalize_spellings(
    vocabulary: pa.StringArray,
) -> tuple[pa.StringArray, pa.BooleanArray]:
    """Lowercase, trim punctuation from and deobfuscate each word. Also return a mask of the obfuscated words."""
    trimmed = pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION),
        _EDGE_PUNCTUATION + "$",
    )
    obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in trimmed.filter(obfuscated).to_pylist()
        ],
        pa.string(),
    )
    return pc.replace_with_mask(trimmed, obfuscated, deobfuscated), obfuscated


def _extract_terms(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the words and their stems for each stem length. A trailing hyphen distinguishes stems from full words."""
    word_lengths = pc.utf8_length(words)
    terms = [words]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "", "-"
        )
        terms.append(pc.if_else(pc.greater(word_lengths, stem_length), stems, words))
    return terms


def _second_person_proximity(
    words: TokenizedTexts, hit_idx: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Sum, per text, the inverse distance from each hit to the nearest second-person word within the window."""
    proximity = np.zeros(len(hit_idx))
    for distance in range(PROXIMITY_WORDS, 0, -1):
        for neighbor_idx in (hit_idx - distance, hit_idx + distance):
            idx = np.clip(neighbor_idx, 0, len(is_second_person) - 1)
            proximity[
                (idx == neighbor_idx)
                & is_second_person[idx]
                & (words.owner[idx] == words.owner[hit_idx])
            ] = (1 / distance)
    return np.bincount(words.owner[hit_idx], proximity, len(words.counts))
