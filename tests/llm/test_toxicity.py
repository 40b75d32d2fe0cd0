import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cratekeep.llm import jobs, toxicity
from cratekeep.llm.corpus import sample_labelled_docs, read_table, get_training_labels
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    create_labels_df,
    generate_text,
    read_stored_rows,
)
from tests.results import rows
from tests.shelf import create_df

# Synthetic slurs that share a stem and appear in no built-in word list.
SLURS = ["xqwoth" + suffix for suffix in ("a", "en", "ig", "or")]


def generate_toxic_text(
    rng: random.Random, n_words: int, toxic_terms: list[str]
) -> str:
    words = generate_text(rng, n_words).split() + rng.choices(
        toxic_terms, k=2 + n_words // 25
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    term_lists = [None, None, None, SLURS, toxicity.INSULTS] * 50
    sizes = [rng.randint(10, 200) for _ in term_lists]
    texts = [
        generate_toxic_text(rng, size, terms) if terms else generate_text(rng, size)
        for terms, size in zip(term_lists, sizes)
    ]
    labels = [
        (doc_id, int(terms is not None)) for doc_id, terms in enumerate(term_lists)
    ]
    edge_case_labels = [(900, 0), (901, None), (None, 1), (904, 0), (904, 0), (5000, 1)]
    return toxicity.fit(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]),
        create_labels_df(spark, labels + edge_case_labels),
        trees=4,
    )


def test_detects_learned_stems_and_obfuscated_insults_anywhere_in_text(spark, model):
    rng = random.Random(4)
    texts = [
        generate_toxic_text(rng, 60, ["Xqwothlich!"]),
        generate_toxic_text(rng, 60, ["1d10t", "m.o.r.o.n", "STUP1D"]),
        generate_text(rng, 5000) + " idiot" * 400,
        generate_text(rng, 60),
    ]
    assert [
        score >= 0.5
        for _, score in rows(model.score(documents(spark, list(enumerate(texts)))))
    ] == [1, 1, 1, 0]


def test_edge_case_rows_get_low_scores(spark, model):
    scored = rows(model.score(documents(spark, make_edge_case_rows())))
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= score < 0.5 for _, score in scored)
    assert model.score(documents(spark, [])).isEmpty()


def test_calibration_is_non_decreasing(model):
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


def test_second_person_proximity_decays_with_distance_and_does_not_cross_documents():
    lexicon = toxicity.Lexicon(["idiot"], pa.array([], pa.string()), np.zeros((1, 0)))
    features = lexicon.features(
        pa.array(["you idiot a b", "You, a b idiot", "a b c you", "idiot a b c"])
    ).to_pylist()
    assert [4 * row[5] for row in features] == pytest.approx([1, 1 / 3, 0, 0])


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(904, 0)], 0.0), ([(904, 1)], 1.0)]
)
def test_empty_or_single_class_labels_yield_constant_score(spark, marks, score):
    docs = documents(spark, make_edge_case_rows())
    assert set(
        rows(toxicity.fit(docs, create_labels_df(spark, marks)).score(docs), "score")
    ) == {(score,)}


def test_training_sample_is_capped_and_excludes_held_out_documents(spark):
    train_labels_df = get_training_labels(
        create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)]),
        "label",
    )
    sampled = rows(
        sample_labelled_docs(
            documents(spark, [(doc_id, "") for doc_id in range(200)]),
            train_labels_df,
            50,
        ),
        "doc_id",
    )
    assert len(sampled) == 50
    assert all(zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in sampled)


def test_held_out_f1_and_calibration_meet_thresholds(spark, data_root):
    labels = dict(read_stored_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scored = rows(jobs.toxicity_scores(spark, str(data_root / "sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    actual, score, predicted = np.array(
        [(labels[row[0]], *row[2:]) for row in scored if row[1] and row[0] in labels]
    ).T
    assert 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum()) > 0.9
    assert abs(score.mean() - actual.mean()) < 0.02


def test_labels_override_seed_list_and_all_predictive_terms_are_learned(spark):
    rng = random.Random(5)
    toxic_terms = [
        f"zq{i}x".translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(60_000)
    ]
    labelled_texts = [
        (f"{generate_text(rng, 30)} the dumb waiter", 0) for _ in range(60)
    ]
    labelled_texts += [
        (" ".join(rng.sample(toxic_terms, len(toxic_terms))), 1) for _ in range(4)
    ]
    train_df = create_df(
        spark,
        "text string, label double, fold int",
        [(*row, n % 5) for n, row in enumerate(labelled_texts)],
    )
    lexicon = toxicity._learn_lexicon(train_df, ["dumb", "idiot"])
    assert set(lexicon.terms.to_pylist()) >= set(toxic_terms)
    assert [
        row[0]
        for row in lexicon.features(
            pa.array(["dumb waiter", "idiot waiter"])
        ).to_pylist()
    ] == [0, 0.5]


def test_features_match_hand_computed_values():
    lexicon = toxicity.Lexicon(
        ["idiot"], pa.array(["mean", "vile-"]), np.array([[0.6, 0.8]])
    )
    text = "YOU mean 1d10t, vilest of all?!"
    hits = [3, 2, 1]
    insults = 1
    second_person = 1
    proximity = 11 / 6
    all_caps = 1
    obfuscated = 1
    obfuscated_hits = 1
    per_word = [
        count / 6
        for count in (
            *hits,
            insults,
            second_person,
            proximity,
            all_caps,
            obfuscated,
            obfuscated_hits,
        )
    ]
    per_byte = [count / (len(text) + 1) for count in (3, 3, 2)]
    text_features, empty_features = lexicon.features(pa.array([text, ""])).to_pylist()
    assert text_features == pytest.approx([*per_word, *per_byte, *hits, 0]) and not any(
        empty_features
    )


def test_learned_term_counts_toward_density_only_with_second_hit_obfuscation_or_target():
    lexicon = toxicity.Lexicon(["idiot"], pa.array(["trash"]), np.array([[0.95]]))
    texts = ["the trash", "trash and trash", "the tr4sh", "you trash", "the idiot"]
    hits_and_isolated_weight = [
        row[-2:] for row in lexicon.features(pa.array(texts)).to_pylist()
    ]
    assert hits_and_isolated_weight == [[0, 0.95], [2, 0], [1, 0], [1, 0], [1, 0]]


def test_single_term_flags_text_when_supported_by_labels(spark):
    rng = random.Random(6)
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    texts = [
        (doc_id, f"{generate_text(rng, 30)} {SLURS[0] * toxic}")
        for doc_id, toxic in labels
    ]
    model = toxicity.fit(
        documents(spark, texts), create_labels_df(spark, labels), trees=2
    )
    scored = rows(
        model.score(
            documents(
                spark, [(0, "a walk in the park"), (1, f"a {SLURS[0]} in the park")]
            )
        )
    )
    assert [score >= 0.5 for _, score in scored] == [0, 1]


def test_benign_uses_of_learned_insults_are_not_toxic(spark, data_root):
    docs, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    # All four sentences are synthetic test data.
    texts = [
        "Please take out the trash before the guests arrive tonight.",
        "The circus clown made the children laugh.",
        "You are trash.",
        "What a pathetic clown.",
    ]
    scored = rows(
        toxicity.fit(docs, get_training_labels(labels_df, "toxic")).score(
            documents(spark, list(enumerate(texts)))
        )
    )
    assert [score >= 0.5 for _, score in scored] == [0, 0, 1, 1]
