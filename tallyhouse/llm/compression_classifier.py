"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text that resembles the
good ones compresses better with their dictionary. The size difference, normalized by text length,
is converted to a probability by Platt scaling fitted on held-out texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, length

from tallyhouse.llm.columns import bounded_sample, uniform, encode_utf8
from tallyhouse.llm.labels import resolve_labels
from tallyhouse.operators.dedupe import first_per_key

_LEVEL = 5
_FOLDS = 5
_RIDGE = 0.01

# Added to each text's length so very short texts do not produce large, noisy ratios.
_SMOOTHING_BYTES = 64


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    content = b"\n".join(texts)
    if len(content) <= size:
        return content
    try:
        return zstandard.train_dictionary(
            size, list(texts), k=200, d=8, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw content dictionary.
        return content[:size]


@dataclass(frozen=True)
class Dictionaries:
    """A compression dictionary for each class."""

    good: bytes
    bad: bytes

    @classmethod
    def train(cls, texts: np.ndarray, is_good: np.ndarray, size: int) -> "Dictionaries":
        return cls(
            _train_dictionary(texts[is_good], size),
            _train_dictionary(texts[~is_good], size),
        )

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Build the regression feature matrix, with one row per text.

        The features are the bytes saved by the good dictionary per byte of text, the inverse text
        length, and the intercept. The inverse length absorbs a dictionary's fixed overhead.
        """
        bytes_saved = self._sizes(self.bad, texts) - self._sizes(self.good, texts)
        lengths = np.array([len(text) for text in texts]) + _SMOOTHING_BYTES
        return np.column_stack(
            [bytes_saved / lengths, 1 / lengths, np.ones(len(texts))]
        )

    @staticmethod
    def _sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            level=_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        return np.array([len(compressor.compress(text)) for text in texts])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a small L2 penalty for separable data."""
    scale = np.sqrt(np.square(features).sum(axis=0) / max(len(is_good), 1))
    scale[scale == 0] = 1
    x_scaled, weights = features / scale, np.zeros(len(scale))

    def loss(candidate: np.ndarray) -> float:
        margins = np.where(is_good, -1, 1) * (x_scaled @ candidate)
        return np.logaddexp(0, margins).sum() + _RIDGE * candidate @ candidate / 2

    for _ in range(50):
        probs = _logistic(x_scaled @ weights)
        hessian = (x_scaled.T * (probs * (1 - probs))) @ x_scaled + _RIDGE * np.eye(
            len(scale)
        )
        step = np.linalg.solve(
            hessian, x_scaled.T @ (is_good - probs) - _RIDGE * weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return weights / scale


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries and the weights that map their features to a probability."""

    dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 6000,
        sample_text_bytes: int = 2**15,
        dictionary_bytes: int = 2**19,
        seed: int = 0,
    ) -> "CompressionClassifier":
        """Fit the classifier on a bounded, uniform sample of the labelled documents.

        See ``resolve_labels`` for the format of ``labels``. Rows are deduplicated by id, keeping
        the text that sorts first. With no training examples, every text scores 0.5.

        Args:
            sample_rows: maximum number of documents collected to the driver.
            sample_text_bytes: longer texts are excluded from the sample but are still scored.
        """
        sampled_labels = bounded_sample(
            resolve_labels(labels), "labelled_id", sample_rows, seed
        )
        texts_df = docs.select(
            col("doc_id").alias("labelled_id"), encode_utf8("text").alias("text")
        )
        train_df = texts_df.where(length("text") <= sample_text_bytes).join(
            broadcast(sampled_labels), "labelled_id"
        )
        train_df = first_per_key(train_df, ["labelled_id"], ["text"])
        sample = train_df.withColumn(
            "draw", uniform(seed, "fold", "labelled_id")
        ).toArrow()
        sample = sample.sort_by("draw")
        return cls._from_sample(
            sample["text"].to_numpy(), sample["good"].to_numpy(), dictionary_bytes
        )

    @classmethod
    def _from_sample(
        cls, texts: np.ndarray, is_good: np.ndarray, dictionary_bytes: int
    ) -> "CompressionClassifier":
        # Compute features out of fold, because dictionaries overfit their training texts.
        features = np.zeros((len(texts), 3))
        for fold in range(_FOLDS):
            held_out = np.arange(len(texts)) % _FOLDS == fold
            fold_dicts = Dictionaries.train(
                texts[~held_out], is_good[~held_out], dictionary_bytes
            )
            features[held_out] = fold_dicts.evidence(texts[held_out])
        dictionaries = Dictionaries.train(texts, is_good, dictionary_bytes)
        return cls(dictionaries, _fit_platt_scaling(features, is_good))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the full ``text`` is good.

        The score depends only on ``text``, so equal texts score equally. Null is treated as empty.
        """
        dictionaries = self.dictionaries
        weights = self.weights

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            features = dictionaries.evidence(texts.to_pylist())
            return pa.array(_logistic((features * weights).sum(axis=1)))

        return docs.withColumn("score", probability(encode_utf8("text")))
