"""Two-stage language identification: predict the family, then the language within that family.

Each stage is a one-vs-one ensemble of linear SVMs. The classifier for two closely related languages
is trained on only those two, so its weights focus on what distinguishes them. Features are hashed
byte trigrams of the full lowercased text.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import arrays, corpus
from landfall.runtime import collect_metadata

UNDETERMINED = "und"
MAX_EXAMPLES = 4000

# ISO 639-1 codes by language family. All other labels form the family "other".
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_LETTER_PATTERN = r"\p{L}"
# Maps every non-letter ASCII byte to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

type _Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one linear classifier with one weight column per class pair.

    A positive margin is a vote for the first class in the pair.
    """

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: list[_Example], labels: np.ndarray, cost: float
    ) -> "OneVersusOne":
        classes = np.unique(labels)
        pairs = list(itertools.combinations(classes, 2))
        weights = np.zeros((_N_FEATURES, len(pairs)), np.float32)
        for column, (positive, negative) in enumerate(pairs):
            rows = np.flatnonzero((labels == positive) | (labels == negative))
            targets = np.where(labels[rows] == positive, 1.0, -1.0)
            weights[:, column] = _fit_linear_svm(
                [examples[row] for row in rows], targets, cost
            )
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence that grows with its minimum margin.

        Ties are broken by the larger minimum margin, then by class order.
        """
        margins = features @ self.weights
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        for column, pair in enumerate(
            itertools.combinations(range(len(self.classes)), 2)
        ):
            for class_idx, margin in zip(
                pair, (margins[:, column], -margins[:, column])
            ):
                votes[:, class_idx] += margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], margin
                )
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        best_idx = np.argmax(votes + confidence / 2, axis=1)
        return self.classes[best_idx], confidence[np.arange(len(features)), best_idx]


@dataclass(frozen=True)
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on rows that have a ``lang`` label and at least one letter in their text.

    The training sample contains at most ``max_examples`` full texts, roughly balanced by language.
    """
    sample = _sample_by_language(docs, max_examples)
    indices, offsets = arrays.flatten_list_array(sample["features"])
    values, _ = arrays.flatten_list_array(sample["values"])
    examples = [
        (indices[start:end], values[start:end])
        for start, end in itertools.pairwise(offsets)
    ]
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    lang_labels = np.array(sample["lang"].to_pylist(), object)
    family_labels = np.array(
        [family_by_lang.get(lang, "other") for lang in lang_labels], object
    )

    def fit_within_family(family: str) -> OneVersusOne:
        rows = np.flatnonzero(family_labels == family)
        return OneVersusOne.fit(
            [examples[row] for row in rows], lang_labels[rows], cost
        )

    family_model = OneVersusOne.fit(examples, family_labels, cost)
    return LanguageModel(
        family_model,
        {family: fit_within_family(family) for family in family_model.classes},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, family, lang_pred and a score in [0, 1] for each row, based only on its text.

    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if
    the model has no trained languages. Duplicate rows and rows with null ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        family, lang = np.full((2, batch.num_rows), UNDETERMINED, object)
        score = np.zeros(batch.num_rows)
        has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN).fill_null(
            False
        )
        rows = pc.indices_nonzero(has_letter).to_numpy()
        if broadcast_model.value.languages:
            features = _extract_features(batch["text"].take(rows))
            family[rows], score[rows] = broadcast_model.value.families.predict(features)
            for family_name, classifier in broadcast_model.value.languages.items():
                in_family = family[rows] == family_name
                lang[rows[in_family]], confidence = classifier.predict(
                    features[in_family]
                )
                score[rows[in_family]] *= confidence
        columns = {
            "doc_id": batch["doc_id"],
            "family": family,
            "lang_pred": lang,
            "score": score,
        }
        return pa.record_batch(columns)

    schema = "doc_id long, family string, lang_pred string, score double"
    return corpus.map_arrow_slices(
        docs.select(*corpus.id_and_text()), predict_batch, schema
    )


def _sample_by_language(docs: DataFrame, max_examples: int) -> pa.Table:
    """Return sparse features for a deterministic sample stratified by language.

    A row's hash, scaled by its language's row count, approximates its rank in a random ordering of
    that language's rows.
    """
    labelled_df = docs.select(
        *corpus.id_and_text(), F.col("lang").cast("string")
    ).dropna(subset="lang")
    lang_counts = collect_metadata(
        labelled_df.groupBy("lang").count(), "languages", limit=10_000
    )
    count_by_lang = F.create_map(*(F.lit(x) for row in lang_counts for x in row)).cast(
        "map<string, long>"
    )
    approx_rank = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5) * count_by_lang[
        F.col("lang")
    ]
    sampled_df = labelled_df.select("lang", "text", approx_rank.alias("place")).filter(
        (F.col("place") < max_examples / max(len(lang_counts), 1))
        & F.col("text").rlike(_LETTER_PATTERN)
    )

    def to_sparse_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        dense = _extract_features(batch["text"])
        rows, indices = np.nonzero(dense)
        offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows))
        return (
            batch.drop_columns("text")
            .append_column(
                "features", arrays.build_list_array(indices.astype(np.int16), offsets)
            )
            .append_column(
                "values", arrays.build_list_array(dense[rows, indices], offsets)
            )
        )

    schema = "lang string, place double, features array<short>, values array<float>"
    features_df = corpus.map_arrow_slices(sampled_df, to_sparse_features, schema)
    return features_df.orderBy("place", "lang").limit(max_examples).toArrow()


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one unit-norm vector per text: the square roots of its relative trigram frequencies."""
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space)
    content, offsets = arrays.utf8_bytes(padded)
    letters = np.frombuffer(
        content.tobytes().translate(_LETTER_TRANSLATION_TABLE) + b"  ", np.uint8
    )
    letters = letters.astype(np.uint32)
    feature_indices = _hash_trigrams(
        letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    )
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for row, (start, end) in enumerate(itertools.pairwise(offsets)):
        counts[row] = np.bincount(feature_indices[start:end], minlength=_N_FEATURES)
    counts[:, _hash_trigrams(np.array([int.from_bytes(b"   ")], np.uint32))] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_trigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)


def _fit_linear_svm(
    examples: list[_Example], targets: np.ndarray, cost: float
) -> np.ndarray:
    """Minimize squared hinge loss by dual coordinate descent, with balanced class weights."""
    class_sizes = np.where(targets > 0, np.sum(targets > 0), np.sum(targets < 0))
    ridge_terms = class_sizes / (cost * len(targets))
    weights = np.zeros(_N_FEATURES)
    alphas = np.zeros(len(targets))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(targets)):
            indices, values = examples[row]
            gradient = (
                targets[row] * (weights[indices] @ values)
                - 1
                + ridge_terms[row] * alphas[row]
            )
            step = max(-gradient / (1 + ridge_terms[row]), -alphas[row])
            if step:
                alphas[row] += step
                weights[indices] += step * targets[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
