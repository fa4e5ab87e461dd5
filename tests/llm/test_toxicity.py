"""Test the FTRL optimizer and the toxicity classifier on held-out rows. Insults are synthetic."""

import numpy as np

from feedwright.llm.ftrl import FtrlOptimizer
from feedwright.llm.queries import read_table, toxicity_scores
from feedwright.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpus import edge_case_documents, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 500).tolist()
    examples = [
        np.append(rng.choice(1000, 10, replace=False) + 2, label) for label in labels
    ]
    sparse, dense = (
        FtrlOptimizer(l1=l1).fit(examples, labels, np.ones(1002)) for l1 in (2, 0)
    )
    assert (
        np.flatnonzero(sparse).tolist() == [0, 1] and sparse[0] < -3 and sparse[1] > 3
    )
    assert np.count_nonzero(dense) > 900


def test_learns_words_word_pairs_and_inflections(frame, docs_of, dice):
    def make_toxic_phrase():
        inflected = f"Grobnak{dice.randrange(999)}"
        return dice.choice([inflected, "go away", f"you {prose(dice, 1)} fool"])

    def make_benign_phrase():
        return dice.choice(["away we go", "fool me you", "grow"])

    examples = [
        (
            n,
            f"{prose(dice, 20)} {make_benign_phrase() if n % 4 else make_toxic_phrase()} {prose(dice, 20)}",
        )
        for n in range(1500)
    ]
    edge_cases = [
        *edge_case_documents(dice),
        (9008, f"{prose(dice, 50_000, 50)} grobnaks"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(1200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
    ]
    docs = docs_of(examples + edge_cases)
    model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, labels).selectExpr("*", "'x' AS text")
    )
    rows = with_toxicity(docs, model).collect()
    assert len(rows) == len(examples + edge_cases) and len(model.features) < 100
    toxic_ids = {row.doc_id for row in rows if row.toxicity >= 0.7}
    assert toxic_ids == {*range(0, 1500, 4), 9008}


def test_distinguishes_repeated_toxic_terms_from_single_mention(frame, docs_of, dice):
    def make_text(mentions):
        return " ".join(
            [prose(dice, 30), *(f"grobnak{dice.randrange(10**6)}" for _ in mentions)]
        )

    docs = docs_of([(n, make_text(range(1 if n % 4 else 3))) for n in range(600)])
    model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    rejected = (
        with_toxicity(docs, model).filter("doc_id >= 400 AND toxicity >= 0.7").collect()
    )
    assert {row.doc_id for row in rejected} == set(range(400, 600, 4))


def test_model_without_labels_returns_neutral_score(frame, docs_of):
    model = fit_toxicity(docs_of([(1, "a")]), frame(LABELS_SCHEMA, []))
    assert with_toxicity(docs_of([(1, "a")]), model).first().toxicity == 0.5
    assert with_toxicity(docs_of([]), model).collect() == []


def test_learns_no_features_from_single_toxic_example(frame, docs_of):
    model = fit_toxicity(
        docs_of([(1, "a"), (2, None)]), frame(LABELS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert not len(model.features)


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    predictions = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    counts = predictions.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts.first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
