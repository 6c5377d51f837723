"""Toxicity scoring with a factorization machine over hashed terms.

A term is the 32-bit hash of a lowercased word or of its stem, a prefix shared by its inflections.
Each term counts once per text, so a few insults carry the same weight in a long text as in a short
one.

The model has two kinds of features: *cues*, which are terms significantly more frequent in toxic
texts, and *context* terms, which are all others that meet a minimum document frequency. Context
terms are weak signals alone but matter in interactions, such as an insult with a group's name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import arrays, corpus
from landfall.llm.corpus import stored
from landfall.llm.factorization import FactorizationMachine, SparseRows
from landfall.runtime import temporary_tables

MAX_EXAMPLES = 40_000
MIN_CONTEXT_TEXTS = 5
STEM_CHARS = 6

# G-test critical value for a one-sided significance level of 1e-4.
_MIN_EVIDENCE = 13.8
_DROPOUT = 0.3


@dataclass(frozen=True)
class Vocabulary:
    """The hashed terms used as model features: cues first, then context terms."""

    terms: np.ndarray
    n_cues: int

    def encode(self, term_lists: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build sparse feature rows, with cues set to 1 and context terms L2-normalized."""
        terms, offsets = arrays.flatten_list_array(term_lists)
        vocab_indices = pc.index_in(terms, pa.array(self.terms))
        oov_positions = pc.indices_nonzero(vocab_indices.is_null())
        features = vocab_indices.drop_null().to_numpy()
        offsets = offsets - np.searchsorted(
            oov_positions.to_numpy().astype(np.int64), offsets
        )
        cue_positions = np.flatnonzero(features < self.n_cues)
        n_context = np.diff(offsets - np.searchsorted(cue_positions, offsets))
        values = np.repeat(
            np.maximum(n_context, 1).astype(np.float32) ** -0.5, np.diff(offsets)
        )
        values[cue_positions] = 1
        return SparseRows(offsets, features, values)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_context_texts: int = MIN_CONTEXT_TEXTS,
    n_factors: int = 4,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has columns doc_id and ``toxic`` (0 or 1). Null ids and labels are skipped, and a
    document with conflicting labels is treated as toxic. Examples are deduplicated by terms and
    label so that copies of a text carry no extra weight.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(*corpus.id_and_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def extract_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"toxic": batch["toxic"], "terms": _extract_terms(batch["text"])}
        )

    with temporary_tables(docs.sparkSession):
        examples = corpus.map_arrow_slices(
            texts, extract_batch_terms, "toxic boolean, terms array<int>"
        )
        examples = stored(examples.distinct())
        vocabulary = _select_vocabulary(examples, min_context_texts)

        def drop_oov_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = vocabulary.encode(batch["terms"])
            terms = arrays.build_list_array(
                vocabulary.terms[rows.features], rows.bounds
            )
            return batch.drop_columns("terms").append_column("terms", terms)

        ranked = examples.select(
            F.xxhash64("terms", "toxic").alias("rank"), "toxic", "terms"
        )
        pruned = corpus.map_arrow_slices(
            ranked, drop_oov_terms, "rank long, toxic boolean, terms array<int>"
        )
        sample = pruned.orderBy("rank").limit(max_examples).toArrow()

    rows = vocabulary.encode(sample["terms"])
    targets = sample["toxic"].to_numpy().astype(float)
    n_terms = len(vocabulary.terms)
    classifier = FactorizationMachine.fit(
        rows, targets, n_terms, n_factors, dropout=_DROPOUT
    )
    return ToxicityModel(vocabulary, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id and a toxicity ``score`` in [0, 1], based only on its full text.

    A null or empty text scores the same as any text with no known terms. A model trained without
    labels always scores 0.5. Duplicate rows and rows with null ids are preserved.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = model.vocabulary.encode(_extract_terms(batch["text"]))
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.machine.probabilities(rows)}
        )

    return corpus.map_arrow_slices(
        docs.select(*corpus.id_and_text()), score_batch, "doc_id long, score double"
    )


def _extract_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct terms, sorted by unsigned hash."""
    words, offsets = arrays.split_words(pc.utf8_lower(texts))
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARS)
    hashes = np.stack(
        (arrays.hash_words(words), arrays.splitmix64(arrays.hash_words(stems)))
    )
    keys = np.sort(
        arrays.lengths_to_parent_indices(np.diff(offsets)) << 32
        | (hashes >> 32).view(np.int64),
        None,
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return arrays.build_list_array(keys.astype(np.int32), offsets)


def _select_vocabulary(examples: DataFrame, min_context_texts: int) -> Vocabulary:
    n_texts, n_toxic = examples.select(F.count("*"), F.count_if("toxic")).first()
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = stored(
        counts.agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic"))
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    )
    is_cue = (g_statistic >= _MIN_EVIDENCE) & (
        toxic_freq * n_texts > doc_freq * n_toxic
    )

    def collect_terms(condition: Column) -> np.ndarray:
        return np.sort(
            counts.filter(condition).select("term").toArrow()["term"].to_numpy()
        )

    cues = collect_terms(is_cue)
    context = collect_terms(~is_cue & (doc_freq >= min_context_texts))
    return Vocabulary(np.concatenate((cues, context)), len(cues))


def _log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
    """Return the Bernoulli log-likelihood of a group's labels at its observed toxicity rate."""
    class_log_likelihoods = (
        F.when(count > 0, count * F.log(F.try_divide(count, n_texts))).otherwise(0)
        for count in (n_toxic, n_texts - n_toxic)
    )
    return sum(class_log_likelihoods)
