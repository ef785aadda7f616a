"""Toxicity scoring based on the abusive clauses that a weighted grammar detects in a text.

Training learns two things from the labels: which word stems are insults, and how to map a text's
maximum clause weight and abuse density (per 100 words) to a probability. The context rules are
defined in ``abuse_grammar``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log1p, sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercheck.llm.abuse_grammar import (
    COMMON_INSULTS,
    STEM_LENGTHS,
    WORD_END,
    AbuseGrammar,
    Clause,
)
from ledgercheck.llm.corpus import (
    drop_null_doc_ids,
    apply_text_udf,
    prepare_workers,
    select_texts,
)
from ledgercheck.llm.sampling import hash_sample
from ledgercheck.scratch import WorkingSpace, materialize

# Prior for the intercept, abuse density and maximum clause weight. The fit shrinks towards it.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 2.0])
_MIN_SUPPORT = 3
_MIN_DOC_FREQUENCY = 2
_MAX_VOTES = 3
_MIN_WEIGHT = 0.1
_SKETCH_SIZE = 16
_CLAUSE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()}
)
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "clauses": pa.list_(_CLAUSE_TYPE)})


class _StemCounts(NamedTuple):
    """A stem's counts in toxic and all examples, and its toxic document frequency (``holders``)."""

    stem: str
    toxic: float
    total: float
    holders: int

    def less_one(self, label: int) -> Self:
        """Return leave-one-out counts, excluding one example with this stem and label, if any."""
        contribution = self.toxic / self.holders if label else 1
        toxic = self.toxic - contribution * label
        return self._replace(toxic=toxic, total=max(self.total - contribution, toxic))


@dataclass(frozen=True)
class ToxicityModel:
    grammar: AbuseGrammar
    coefficients: np.ndarray

    def judge(self, text: str) -> tuple[float, list[Clause]]:
        clauses = self.grammar.abusive_clauses(text)
        return (
            float(_sigmoid(self.coefficients @ _extract_features(text, clauses))),
            clauses,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    lexicon_size: int = 50_000,
) -> ToxicityModel:
    """Fit a model on up to ``sample_size`` documents that ``labels`` marks as ``toxic`` 0 or 1.

    Documents are sampled by a hash of their ID, and the model has at most ``lexicon_size`` stems.
    Null labels and labels without a document are ignored; conflicting labels resolve to 1. Unless
    both classes are present, the model falls back to the built-in insults and prior coefficients.
    """
    prepare_workers(documents.sparkSession)
    with WorkingSpace():
        examples = materialize(
            _deduplicate_examples(
                materialize(_sample_labelled_documents(documents, labels, sample_size))
            )
        )
        base_rate = examples.agg(F.avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return ToxicityModel(_fit_grammar([], 0), _PRIOR_COEFFICIENTS)
        candidates = _find_candidate_stems(examples, base_rate).limit(lexicon_size)
        stem_counts = list(map(_StemCounts._make, candidates.collect()))
        # Use leave-one-out grammars to avoid label leakage: each example is treated as unseen text.
        leave_one_out_grammars = [
            _fit_grammar([counts.less_one(label) for counts in stem_counts], base_rate)
            for label in (0, 1)
        ]

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = [
                    _extract_features(
                        text, leave_one_out_grammars[label].abusive_clauses(text)
                    )
                    for text, label in zip(
                        batch["text"].to_pylist(), batch["toxic"].to_pylist()
                    )
                ]
                yield pa.record_batch({"features": features, "toxic": batch["toxic"]})

        training_rows = examples.mapInArrow(
            featurize_batches, "features array<double>, toxic int"
        ).collect()
    coefficients = _fit_logistic(*map(np.array, zip(*sorted(training_rows))))
    return ToxicityModel(_fit_grammar(stem_counts, base_rate), coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1) and abusive ``clauses``.

    Scoring uses only the text, without truncation. Null or empty text scores the same as text with
    no abusive clauses. Rows with a null ID are dropped; duplicate rows are preserved.
    """
    prediction = _predict_toxicity(documents.sparkSession, model).alias("judged")
    return (
        drop_null_doc_ids(documents)
        .select("doc_id", prediction)
        .select("doc_id", "judged.*")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and duplicates."""
    score = _predict_toxicity(documents.sparkSession, model)["score"]
    return drop_null_doc_ids(documents).filter(score < threshold)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda text: broadcast_model.value.judge(text), _PREDICTION_TYPE
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", sample_size)
    return (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("text_hash")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples using a sketch of their word trigrams.

    An example is kept if it has the lowest ``doc_id`` for most of the trigrams in its sketch.
    Duplicates of one toxic text would otherwise make each of its rare words look like an insult.
    """
    shifted_words = (F.slice("words", start, F.size("words")) for start in (1, 2, 3))
    trigram_hashes = F.transform(
        F.arrays_zip(*shifted_words), lambda trigram: F.xxhash64(trigram)
    )
    sketch = F.slice(F.sort_array(F.array_distinct(trigram_hashes)), 1, _SKETCH_SIZE)
    doc_info = F.struct("doc_id", F.size("sketch").alias("size"))
    canonical_docs = (
        examples.select("doc_id", _words().alias("words"))
        .select("doc_id", sketch.alias("sketch"))
        .select(doc_info.alias("holder"), F.explode_outer("sketch").alias("triple"))
        .groupBy("triple")
        .agg(F.min("holder").alias("first"))
        .groupBy("first.doc_id", "first.size")
        .count()
        .filter("2 * count > size")
    )
    return examples.join(F.broadcast(canonical_docs), "doc_id", "semi").distinct()


def _find_candidate_stems(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return ``_StemCounts`` rows for candidate insult stems, by descending toxic count.

    An example counts once per distinct word with the stem, capped at ``_MAX_VOTES``. Pooling
    related words this way learns a stem from fewer labels than any one of its words would need.
    """

    def extract_stems(word: Column) -> Column:
        full_word = F.concat(word, F.lit(WORD_END))
        prefixes = (F.substring(full_word, 1, length) for length in STEM_LENGTHS)
        return F.array_distinct(F.array(full_word, *prefixes))

    def flag_occurrence(stem: Column, index: Column) -> Column:
        is_first, within_cap = (
            ~stem.eqNullSafe(F.get("held", index - lag)) for lag in (1, _MAX_VOTES)
        )
        return F.struct(
            stem.alias("stem"), is_first.alias("first"), within_cap.alias("valid")
        )

    sorted_stems = F.sort_array(
        F.flatten(F.transform(F.array_distinct(_words()), extract_stems))
    )
    min_toxic_rate = base_rate + (1 - base_rate) * sqrt(_MIN_WEIGHT)
    toxic = F.col("toxic")
    return (
        examples.select(sorted_stems.alias("held"), "toxic")
        .select(F.inline(F.transform("held", flag_occurrence)), "toxic")
        .filter("valid")
        .groupBy("stem")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.count("*").alias("total"),
            F.count_if(F.col("first") & (toxic == 1)).alias("holders"),
        )
        .filter((F.col("holders") >= _MIN_DOC_FREQUENCY) & (toxic >= _MIN_SUPPORT))
        .filter(toxic > (F.col("total") - 1) * min_toxic_rate)
        .orderBy(F.desc("toxic"), "stem")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)


def _fit_grammar(stem_counts: Sequence[_StemCounts], base_rate: float) -> AbuseGrammar:
    """Weight each stem by how far the lower bound of its toxic rate exceeds the base rate."""
    # A prefix with the same toxic count as a longer stem would only add false positives.
    redundant_prefixes = {
        (stem[:end], toxic)
        for stem, toxic, *_ in stem_counts
        for end in range(len(stem))
    }
    weights = {}
    for stem, toxic, total, _ in stem_counts:
        if toxic >= _MIN_SUPPORT and (stem, toxic) not in redundant_prefixes:
            # Lower bound of the Wilson score interval with z = 2.
            lower_bound = (
                toxic + 2 - 2 * sqrt(toxic * (total - toxic) / total + 1)
            ) / (total + 4)
            weights[stem] = (max(lower_bound - base_rate, 0) / (1 - base_rate)) ** 2
    learned_weights = {
        stem: weight for stem, weight in weights.items() if weight >= _MIN_WEIGHT
    }
    return AbuseGrammar(
        {word + WORD_END: 1.0 for word in COMMON_INSULTS} | learned_weights
    )


def _extract_features(text: str, clauses: Sequence[Clause]) -> list[float]:
    weights = [clause.weight for clause in clauses]
    # Smooth the word count by 50 so that very short texts do not get an extreme density.
    density = 100 * sum(weights) / (text.count(" ") + 50) if clauses else 0
    return [1.0, log1p(density), max(weights, default=0.0)]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_precision: float = 0.05
) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with bounded steps."""
    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - prior_precision * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + prior_precision * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(np.abs(step).max(), 1)
    return coefficients


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
