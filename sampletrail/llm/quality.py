"""Document quality classification by regularised quadratic discriminant analysis (Friedman, JASA 1989).

High-quality text is homogeneous while low-quality text varies widely, so each class is modelled as a Gaussian
with its own covariance. Training aggregates the feature moments of all labelled documents on the executors, and
scoring needs only the two means and Cholesky factors. Neither shuffles the text, and all features are derived
from the text alone.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import log, log1p, sqrt
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, broadcast, col, posexplode

from sampletrail.llm.batches import text_or_empty, with_arrow_columns
from sampletrail.operators.materialize import is_broadcastable, materialize_to_parquet
from sampletrail.sources.files import HadoopDirectory

# Lengths and counts are log-transformed and ratios are square-root-transformed to stabilise their variance.
FEATURE_NAMES = (
    "words",
    "word_length",
    "line_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"
_MIN_SPREAD = 0.01


class ClassGaussian(NamedTuple):
    """The Gaussian for one class. ``whitener`` is the inverse Cholesky factor of its covariance, set at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier. A class with no training examples is None."""

    bad: ClassGaussian | None
    good: ClassGaussian | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return P(good) for each row: always 1 if trained without bad examples, and 0 if trained on only bad ones."""
        if self.bad is None or self.good is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``statistics``, the transformed ``FEATURE_NAMES`` values of the full text. Null or empty text gives zeros."""
    extractor = _FeatureExtractor()
    return with_arrow_columns(
        df,
        lambda texts: [list(extractor(texts))],
        [text_or_empty(text_col)],
        "statistics array<double>",
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on all ``documents`` (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, and then by ``shrinkage`` towards
    the diagonal matrix of overall variances. This keeps it invertible even for a class with a single example.

    Other labels and rows with a null doc_id are ignored. Labels are deduplicated, conflicting labels count
    towards both classes, and duplicate documents count once per occurrence.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    valid_labels = materialize_to_parquet(valid_labels.distinct())
    documents = documents.select("doc_id", "text")
    if is_broadcastable(valid_labels):
        examples = with_statistics(documents.join(broadcast(valid_labels), "doc_id"))
    else:
        examples = with_statistics(documents).drop("text").join(valid_labels, "doc_id")
    return fit_discriminant(_compute_class_moments(examples), pooling, shrinkage)


def score_quality(
    df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is good. Text that is null or has no words scores 0."""
    extractor = _FeatureExtractor()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = extractor(texts)
        return [
            np.where(
                features[:, FEATURE_NAMES.index("words")] > 0,
                model.probability(features),
                0.0,
            )
        ]

    return with_arrow_columns(
        df, score_batch, [text_or_empty(text_col)], "quality_score double"
    )


def save_quality_model(
    spark: SparkSession, model: QualityModel, model_dir: str
) -> None:
    """Save a model so that later corpora are scored consistently. ``model_dir`` must not already contain one."""
    class_params = [
        gaussian and [np.asarray(value).tolist() for value in gaussian]
        for gaussian in (model.bad, model.good)
    ]
    HadoopDirectory(spark, model_dir).create_json(
        "model.json", {"statistics": FEATURE_NAMES, "classes": class_params}
    )


def load_quality_model(spark: SparkSession, model_dir: str) -> QualityModel:
    """Read a stored model. One that was fitted on other statistics is refused."""
    model_json = HadoopDirectory(spark, model_dir).read_json("model.json")
    if tuple(model_json["statistics"]) != FEATURE_NAMES:
        raise ValueError(f"the model in {model_dir} was fitted on other statistics")

    def deserialize_gaussian(
        mean: list, whitener: list, log_prior: float
    ) -> ClassGaussian:
        return ClassGaussian(np.array(mean), np.array(whitener), log_prior)

    return QualityModel(
        *(params and deserialize_gaussian(*params) for params in model_json["classes"])
    )


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from the per-class sums of ``outer([1, x], [1, x])``, ordered bad then good."""

    def center_moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        count = sums[0, 0]
        mean = sums[0, 1:] / max(count, 1)
        return count, mean, sums[1:, 1:] - count * np.outer(mean, mean)

    class_stats, (total_count, _, total_scatter) = [
        center_moments(sums) for sums in moments
    ], center_moments(moments.sum(axis=0))

    def fit_gaussian(
        count: float, mean: np.ndarray, scatter: np.ndarray
    ) -> ClassGaussian | None:
        if not count:
            return None
        pooled_cov = sum(scatter for _, _, scatter in class_stats) / total_count
        variances = np.diag(
            np.maximum(np.diag(total_scatter) / total_count, _MIN_SPREAD**2)
        )
        covariance = (1 - shrinkage) * (
            (1 - pooling) * scatter / count + pooling * pooled_cov
        ) + shrinkage * variances
        return ClassGaussian(
            mean,
            np.linalg.inv(np.linalg.cholesky(covariance)),
            log(count / total_count),
        )

    return QualityModel(*(fit_gaussian(*stats) for stats in class_stats))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    dim = len(FEATURE_NAMES) + 1
    augmented = examples.select("label", array_prepend("statistics", 1.0).alias("x"))
    product_sums = array(
        *(F.sum(col("col") * col("x")[column]) for column in range(dim))
    )
    moments = np.zeros((2, dim, dim))
    for label, row, sums in (
        augmented.select("*", posexplode("x"))
        .groupBy("label", "pos")
        .agg(product_sums)
        .collect()
    ):
        moments[label, row] = sums
    return moments


class _FeatureExtractor:
    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.array([self._measure(text) for text in texts.to_pylist()]).reshape(
            -1, len(FEATURE_NAMES)
        )

    def _measure(self, text: str) -> list[float]:
        words = text.lower().split()
        if not words:
            return [0.0] * len(FEATURE_NAMES)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_counts = np.bincount(
            self._character_kinds.take(code_points, mode="clip"), minlength=_SPACE + 1
        ).tolist()
        non_space_count = len(text) - char_counts[_SPACE]
        word_counts = Counter(words)
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        ratios = (
            char_counts[_UPPER] / non_space_count,
            char_counts[_DIGIT] / non_space_count,
            char_counts[_PUNCTUATION] / non_space_count,
            char_counts[_SYMBOL] / non_space_count,
            sum(count for word, count in word_counts.items() if 2 <= len(word) <= 3)
            / len(words),
            len(word_counts) / len(words),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(eq, words, words[1:])) / len(words),
            (len(words) - 1 - len(set(pairwise(words)))) / len(words),
            1 - len(set(lines)) / len(lines),
        )
        return [
            log1p(len(words)),
            log(non_space_count / len(words)),
            log(non_space_count / len(lines)),
            *map(sqrt, ratios),
        ]

    @cached_property
    def _character_kinds(self) -> np.ndarray:
        """Character classes by BMP code point. Higher code points are clipped to the last entry, a symbol."""

        def classify_char(character: str) -> int:
            category = unicodedata.category(character)
            if character.isspace():
                return _SPACE
            if character in _PROSE_PUNCTUATION:
                return _PUNCTUATION
            return (
                _UPPER
                if category == "Lu"
                else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
            )

        return np.array(
            [classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
        )
