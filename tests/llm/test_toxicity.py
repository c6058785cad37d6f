"""Tests for the toxicity clause grammar and supervised training. The abusive sentences are synthetic test data."""

from random import Random

import pyarrow as pa
import pytest

from loanloom.llm.grammar import Symbol, Transducer
from loanloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("Take out the trash.", 1),
        ("You are an IDIOT", 4),
        ("you’re a total idiot!", 4 * 1.5),
        ("You are not an idiot.", 4 * 0.1),
        ("No, you are an idiot.", 4),
        ("She said you are an idiot.", 4 * 0.15),
        ('The sign read "you idiot" in red.', 4 * 0.15),
        ("She said so. You idiot.", 4),
        ("Thank you\nIdiot is a novel", 1),
        ("I will hurt you.", 6),
        ("I will never hurt you.", 6 * 0.1),
        ("You should die.", 6),
        ("You should kill the process.", 0),
        ("The battery will die.", 0),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weight):
    actual = (
        ToxicityModel().score(pa.array(["he said not you", text, "idiot"]))[1].as_py()
    )
    assert actual["clause_score"] == pytest.approx(weight)
    assert (actual["score"] >= 0.5) == (weight >= 4)


def test_transducer_composition_matches_sequential_application():
    rng = Random(1)
    first, second = (
        Transducer.of(
            0,
            lambda state, symbol: (
                rng.randrange(4),
                rng.choice(list(Symbol)),
                rng.random(),
            ),
        )
        for _ in range(2)
    )

    def transduce(transducer, symbols):
        state = 0
        for symbol in symbols:
            state, output, weight = transducer.arcs[state][symbol]
            yield output, weight

    clause = rng.choices(list(Symbol), k=500)
    intermediate, weights = zip(*transduce(first, clause))
    expected = [
        (output, weight * factor)
        for weight, (output, factor) in zip(weights, transduce(second, intermediate))
    ]
    assert list(transduce(first.compose(second), clause)) == expected


def test_training_learns_new_insults_and_generalizes_to_unseen_variants(cluster):
    rng = Random(2)

    def make_text(is_toxic):
        return f"{random_text(rng, 60, 300)} {' '.join(f'grok{rng.getrandbits(30):x}' for _ in range(5 * is_toxic))}"

    docs_df = make_documents(
        cluster,
        [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(150)]
        + EDGE_CASE_ROWS,
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 1),
        (9004, 0),
    ]
    model = train_toxicity_model(
        docs_df,
        cluster.createDataFrame(labels, "doc_id long, toxic int"),
        max_labelled=80,
    )
    assert model.lexicon["grok-"] == Symbol.INSULT
    result_rows = score_toxicity(docs_df, model).collect()
    assert len(result_rows) == 150 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in result_rows
    )
    assert {row.doc_id for row in result_rows if row.score >= 0.5} == set(
        range(0, 150, 5)
    )


def test_falls_back_to_seed_lexicon_without_labels_and_scans_full_text(spark):
    docs_df = make_documents(
        spark, [(1, "All is well. " * 100_000 + "You stupid clown")]
    )
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert model == ToxicityModel()
    (row,) = score_toxicity(docs_df, model).collect()
    assert row.score > 0.5 and [tuple(clause) for clause in row.clauses] == [
        ("you stupid clown", 10.0)
    ]
    assert score_toxicity(make_documents(spark, [])).collect() == []
