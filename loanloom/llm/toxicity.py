"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into the grammar's symbols, and the grammar weighs each clause: "you are an idiot"
counts far more than "he said you are not an idiot". Labelled documents add the insults of the corpus's
own languages to the lexicon, and calibrate the score. Scoring is one pass without a shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from loanloom.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    chunk_slices,
    combine_hashes,
    segment_ids,
    pad_texts,
    segment_sums,
    make_text_udf,
)
from loanloom.llm.corpus import bounded_sample
from loanloom.llm.grammar import Grammar, Symbol, Transducer
from loanloom.operators.picks import pick_last_per_key
from loanloom.scratch import materialize, temporary_steps

# The words that stand for each symbol before anything is learned: English, then German, French and Spanish.
SEED_WORDS = {
    Symbol.INSULT: "asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash worthless "
    "arschloch dummkopf trottel abruti connard crétin imbécile estúpido idiota imbécil",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter sale maldito",
    Symbol.INTENT: "deserve deserves going gonna hope i'll should wanna want we'll will werde vais voy",
    Symbol.HARM: "destroy hurt kill murder punch shoot stab strangle",
    Symbol.DOOM: "die rot suffer töten umbringen tuer matar",
    Symbol.TARGET: "u you you're your yourself dich bist toi tu vous eres tú usted",
    Symbol.NEGATION: "aren't don't isn't never not wasn't won't wouldn't kein nicht nie jamais pas no nunca",
    Symbol.REPORT: "called claimed quoted said says shouted told wrote nannte sagte dit traité dijo llamó",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
    Symbol.STOP: ". ! ? ; … 。",
}

# Ends a learned term that stands for all words beginning with it.
STEM_MARK = "-"
_STEM_LENGTHS = (4, 5, 6, 7)
_ANCHORS = [Symbol.INSULT, Symbol.HARM, Symbol.DOOM]
_SCORES_SCHEMA = "score double, clause_score double, n_words long, clauses array<struct<text: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``calibration`` weighs 1, log(1 + clause score) and log(1 + clause score per 100 words) in a logistic curve."""

    lexicon: Mapping[str, Symbol] = field(
        default_factory=lambda: {
            word: symbol
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
    )
    grammar: Grammar = Grammar()
    calibration: tuple[float, float, float] = (-3.0, 2.5, 0.0)

    @cached_property
    def _machine(self) -> Transducer:
        return self.grammar.transducer()

    def score(self, texts: pa.Array) -> pa.StructArray:
        vocabulary, tokens, offsets = _tokenize(texts)
        symbols = self._symbols(vocabulary)[tokens]
        stops = np.flatnonzero(symbols == Symbol.STOP)
        # Every match holds one of these words, so the other clauses score 0 without being run.
        suspect = np.unique(
            np.searchsorted(stops, np.flatnonzero(np.isin(symbols, _ANCHORS)))
        )
        starts = np.append(0, stops + 1)[suspect]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        matched = {
            (row, " ".join(vocabulary.take(tokens[start:stop]).to_pylist())): weight
            for row, start, stop in zip(
                rows.tolist(), starts.tolist(), stops[suspect].tolist()
            )
            if (weight := self._machine.score(symbols[start:stop].tolist()))
        }

        weights = np.array([*matched.values()], float)
        wording = pa.array([text for _, text in matched], pa.string())
        clause_offsets = np.searchsorted(
            [row for row, _ in matched], np.arange(len(offsets))
        )
        clause_score = segment_sums(weights, clause_offsets, np.float64)
        n_words = segment_sums(symbols < Symbol.QUOTE, offsets)
        return to_struct_array(
            score=_sigmoid(
                _calibration_features(clause_score, n_words) @ self.calibration
            ),
            clause_score=clause_score,
            n_words=n_words,
            clauses=to_list_array(
                to_struct_array(text=wording, weight=weights), clause_offsets
            ),
        )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        terms = pa.array(list(self.lexicon))
        meanings = np.array([*self.lexicon.values(), Symbol.WORD], np.int8)
        symbols = np.zeros(len(words), np.int8)
        for forms in _candidate_terms(words):
            found = meanings[pc.index_in(forms, terms).fill_null(-1).to_numpy()]
            symbols = np.where(symbols == Symbol.WORD, found, symbols)
        return symbols


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """For each row ``doc_id``, the ``score`` of its ``text`` from 0 to 1, and the evidence for it.

    That is ``clause_score``, ``n_words`` and the matched ``clauses`` with their weights. A clause that a
    text repeats counts once. A null or empty text scores as any text without a match. Without a model,
    the seed lexicon is used as it is.
    """
    return _score_documents(docs, "doc_id", model or ToxicityModel())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel | None = None,
    max_labelled: int = 20_000,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Extend the lexicon and calibrate the score on a sample of at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). A word, or the beginning of words, becomes an insult
    if ``min_precision`` of its uses are in toxic documents and chance does not explain that. Null labels
    and texts are ignored, and an id with both labels counts as toxic. Copies and most near copies count
    once, or all their rare words would look like insults. Without examples of both kinds the ``start``
    model is returned.
    """
    model = start or ToxicityModel()
    known = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    chosen = broadcast(bounded_sample(known, max_labelled, "doc_id"))
    labelled = docs.select("doc_id", "text").dropna().join(chosen, "doc_id")
    with temporary_steps(docs.sparkSession):
        examples = materialize(_deduplicate_examples(labelled))
        sizes = [
            row["count"] for row in examples.groupBy(col("toxic") > 0).count().collect()
        ]
        if len(sizes) < 2:
            return model
        if sum(sizes) > max_labelled:
            examples = materialize(bounded_sample(examples, max_labelled, "text"))
        learned = dict.fromkeys(
            _learn_insult_terms(examples, min_precision), Symbol.INSULT
        )
        model = replace(model, lexicon={**learned, **model.lexicon})
        scored = _score_documents(examples, "toxic", model).select(
            "toxic", "clause_score", "n_words"
        )
        toxic, clause_score, n_words = scored.toArrow().columns
    evidence = _calibration_features(clause_score.to_numpy(), n_words.to_numpy())
    return replace(
        model,
        calibration=_calibrate(
            evidence, toxic.to_numpy() > 0, np.array(model.calibration)
        ),
    )


def _score_documents(docs: DataFrame, beside: str, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = make_text_udf(lambda texts: shared.value.score(texts), _SCORES_SCHEMA)
    return docs.select(beside, score("text").alias("found")).select(beside, "found.*")


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """One of the texts that have the same label and the same lowest, or highest, hash of three words in a row."""

    def extremes(texts: pa.Array) -> pa.StructArray:
        words = Words.split(pad_texts(texts, after=" . . ."))
        hashes = words.hashes()
        triples = combine_hashes(
            combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
        ).view(np.int64)
        own = [triples[start : end - 2] for start, end in pairwise(words.offsets)]
        return to_struct_array(
            **{
                pick.__name__: np.array([*map(pick, own)], np.int64)
                for pick in (np.min, np.max)
            }
        )

    signed = labelled.withColumn(
        "hashes", make_text_udf(extremes, "min long, max long")("text")
    )
    once = pick_last_per_key(
        signed.select("*", "hashes.*"), ["toxic", "min"], ["text"], ["text", "max"]
    )
    return pick_last_per_key(once, ["toxic", "max"], ["text"], ["text"]).drop("max")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words and marks of some texts, the number of each token, and the texts' offsets.

    Every line ends with a full stop.
    """
    plain = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(pad_texts(texts, after="\n")), "\n", "."),
        "’",
        "'",
    )
    spaced = pc.utf8_trim_whitespace(
        pc.replace_substring_regex(plain, r"[^\pL\pN\pM\s']", r" \0 ")
    )
    split = pc.utf8_split_whitespace(spaced)
    encoded = split.flatten().dictionary_encode()
    return (
        pc.utf8_trim(encoded.dictionary, "'"),
        encoded.indices.to_numpy(),
        split.offsets.to_numpy(),
    )


def _candidate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """The forms under which words can be in the lexicon: whole, then by each length of stem (null if too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _learn_insult_terms(examples: DataFrame, min_precision: float) -> list[str]:
    """A use is a distinct word in a document, so a stem gains from each of its forms but not from repetition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunk_slices(batch["text"], 1 << 22):
                vocabulary, tokens, offsets = _tokenize(batch["text"][part])
                rows, words = np.divmod(
                    np.unique(
                        segment_ids(offsets) * np.int64(len(vocabulary)) + tokens
                    ),
                    len(vocabulary),
                )
                toxic = batch["toxic"][part].to_numpy()[rows] > 0
                for forms in _candidate_terms(vocabulary):
                    terms = forms.dictionary_encode(null_encoding="encode")
                    used, size = terms.indices.to_numpy()[words], len(terms.dictionary)
                    in_documents = np.unique(rows[toxic] * size + used[toxic]) % size
                    counts = [
                        np.bincount(numbers, minlength=size)
                        for numbers in (used, used[toxic], in_documents)
                    ]
                    yield pa.record_batch(
                        [terms.dictionary, *counts], ["term", *measures]
                    ).drop_null()

    measures = ["uses", "toxic_uses", "toxic_docs"]
    partial = examples.mapInArrow(
        count, "term string, uses long, toxic_uses long, toxic_docs long"
    )
    terms = materialize(
        partial.groupBy("term").agg(*[F.sum(name).alias(name) for name in measures])
    )
    uses = col("uses")
    toxic_uses = col("toxic_uses")
    tested, by_chance = terms.agg(
        count_if(uses > 1), (F.sum(toxic_uses) + 1) / (F.sum(uses) + 2)
    ).first()
    # The log-likelihood ratio of the wanted precision against chance must outweigh the number of terms tried.
    precision = min((1 + min_precision) / 2, 0.99)
    in_favour = math.log(precision / by_chance)
    against = math.log((1 - by_chance) / (1 - precision))
    is_certain = toxic_uses * in_favour - (uses - toxic_uses) * against > math.log(
        tested + 1
    )
    insulting = (
        is_certain & (toxic_uses >= min_precision * uses) & (col("toxic_docs") > 1)
    )
    found = dict(
        terms.filter(insulting & col("term").rlike(r"\p{L}"))
        .select("term", "uses")
        .collect()
    )
    # The stem of a single word says nothing about other words: "pathetic" must not condemn "paths".
    words = [term for term in found if not term.endswith(STEM_MARK)]
    single = {
        (word[:length] + STEM_MARK, found[word])
        for word in words
        for length in _STEM_LENGTHS
    }
    return sorted(term for term, _ in found.items() - single)


def _calibration_features(clause_score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = 100 * clause_score / np.maximum(n_words, 100)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(clause_score), np.log1p(density)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(
    evidence: np.ndarray, toxic: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Logistic regression with a unit Gaussian prior. Steps by an upper bound of the curvature always converge."""
    weights = prior
    inverse = np.linalg.inv(evidence.T @ evidence / 4 + np.eye(len(prior)))
    while True:
        step = inverse @ (
            evidence.T @ (toxic - _sigmoid(evidence @ weights)) - (weights - prior)
        )
        weights = weights + step
        if np.abs(step).max() < 1e-7:
            return tuple(weights.round(4).tolist())
