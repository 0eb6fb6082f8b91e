"""The insults in this file, both plain and obfuscated, are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import string_kernel
from starloom.llm.queries import read_table, toxicity_scores
from starloom.llm.sentence_labels import label_sentences
from starloom.llm.sentences import split_sentences
from starloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import collect_multiset, make_df, listed

INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


def make_sentence(seed, insult=None):
    words = generate_text(seed, 9)
    return " ".join([*words[:4], *([insult] if insult else []), *words[4:]]) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_sentence(n, INSULTS[n % 4]), 1) for n in range(200)]
    rows += [(make_sentence(-n), 0) for n in range(1, 1500)] + [
        (None, 1),
        ("", 0),
        ("dimwit", None),
    ]
    return fit_toxicity(make_df(spark, "text string, label int", *rows))


def subsequences(word):
    padded, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded)), 3):
        if (skipped := indices[2] - indices[0] - 2) <= string_kernel.MAX_SKIP:
            weights["".join(padded[i] for i in indices)] += string_kernel.DECAY**skipped
    norm = np.linalg.norm(list(weights.values()))
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


def test_string_kernel_matches_reference_implementation():
    words = ["dimwit", "dimxwit", "diiimwit", "witdim", "a", "aaaaaa", "𠮷éa"]
    features = list(map(subsequences, words))
    cosines = [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    lengths = [len(word) + 2 for word in words]
    length_penalties = [
        [(min(a, b) / max(a, b)) ** 2 for b in lengths] for a in lengths
    ]
    matrix = string_kernel.LandmarkKernel(words).project(
        pa.array(words), np.eye(len(words))
    )
    assert matrix == pytest.approx(
        np.multiply(cosines, length_penalties) ** string_kernel.SHARPNESS
    )


def test_splits_sentences_and_normalizes_words():
    texts = ["One, t-w.o! Three\nd i m w i t", "", "?!", "a b", "c d ok", "x1 " * 33]
    sentences = split_sentences(pa.array(texts))
    expected = [
        "one two",
        "three",
        "dimwit",
        "a b",
        "c d ok",
        " ".join(["x1"] * 32),
        "x1",
    ]
    assert sentences.strings().to_pylist() == expected
    assert sentences.texts.tolist() == [0, 0, 0, 3, 4, 5, 5]


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    obfuscated = [
        "d.i.m.w.i.t",
        "D i M w I t",
        "block-head",
        "blockxhead",
        "numbbskull",
        "dimwiit",
    ]
    toxic = [
        make_sentence(f"new{n}", insult)
        for n, insult in enumerate(INSULTS + obfuscated)
    ]
    clean = [make_sentence(f"fresh{n}") for n in range(200)] + [
        "head block",
        "a dim light",
    ]
    scores = sorted(listed(score_toxicity(documents(spark, toxic + clean), model)))
    assert [score >= 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_detects_single_insult_at_end_of_long_document(spark, model):
    long_text = " ".join(generate_text("long", 200_000))
    docs_df = documents(spark, [long_text, f"{long_text} dimwit", "ab" * 100_000])
    assert sorted(listed(drop_toxic(docs_df, model), "doc_id")) == [(0,), (2,)]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = make_edge_case_documents(spark, "You dimwit")
    scores_df = score_toxicity(docs_df, ToxicityModel.from_json(model.to_json()))
    assert collect_multiset(scores_df.filter("score BETWEEN 0.5 AND 1"), "doc_id") == {
        (1,): 2,
        (None,): 1,
    }
    assert scores_df.filter("score BETWEEN 0 AND 0.02").count() == 4
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(
        docs_df.filter("NOT text <=> 'You dimwit'")
    )
    assert drop_toxic(docs_df.limit(0), model).count() == 0


def test_labels_only_sentences_containing_insults_as_toxic(spark):
    texts = [
        make_sentence(n) + " " + make_sentence(-n, "dimwit" if n < 30 else None)
        for n in range(300)
    ]
    labels = [(n, int(n < 30)) for n in range(299)] + [(0, 0), (299, None), (None, 1)]
    doc_labels_df = make_df(spark, "doc_id long, label int", *labels)
    sentence_labels_df = label_sentences(documents(spark, texts), doc_labels_df)
    counts = collect_multiset(
        sentence_labels_df.selectExpr("contains(text, 'dimwit')", "label")
    )
    assert counts == {(True, 1): 30, (False, 0): 2 * 269}


def test_detects_inflected_insult_in_three_documents_but_not_in_one(spark):
    def make_inflected_text(seed, stem):
        return " ".join(
            make_sentence(f"{seed}{suffix}", stem + suffix)
            for suffix in ("a", "os", "ing", "ette")
        )

    toxic = [
        make_inflected_text(0, "dimwit"),
        make_inflected_text(1, "dimwit"),
        make_inflected_text(2, "dimwit"),
        make_inflected_text(3, "quartz"),
    ]
    texts = toxic + [make_sentence(n) for n in range(26)]
    doc_labels_df = make_df(
        spark, "doc_id long, label int", *[(n, int(n < 4)) for n in range(30)]
    )
    toxic_sentences_df = label_sentences(documents(spark, texts), doc_labels_df).filter(
        "label = 1"
    )
    assert collect_multiset(
        toxic_sentences_df.selectExpr("contains(text, 'dimwit')")
    ) == {(True,): 12}


def test_model_trained_without_labels_flags_nothing(spark):
    docs_df = make_edge_case_documents(spark, "You dimwit")
    model = fit_toxicity(
        label_sentences(docs_df, make_df(spark, "doc_id long, label int"))
    )
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(docs_df)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = collect_multiset(predictions_df.filter("held_out"), "toxic", "predicted")
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) >= 0.9
    assert counts[0, 1] / (counts[0, 1] + counts[0, 0]) <= 0.02
