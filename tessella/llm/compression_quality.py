"""Quality scores from how well two compression dictionaries fit a text.

One Zstandard dictionary is trained on good and one on bad labelled texts. A text
compresses better with the dictionary of its own kind, so the normalised difference of
the two sizes tells which it resembles. A logistic fit on labelled texts that neither
dictionary has seen turns it into a probability; the fit also takes the
compression ratio, because text that merely repeats itself fits both dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import id_and_text

DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Added to a text's length, so that fixed overhead does not make short texts look dense.
FRAME_BYTES = 50


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the weights of the logistic fit."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:  # too short to hold anything that a text could refer to
        return zstandard.ZstdCompressor(level=LEVEL, write_checksum=False)
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_dict_id=False)


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: 1, the normalised size difference, the compression ratio."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    rows = []
    for text in texts:
        raw = text.encode()
        g, b = len(with_good.compress(raw)), len(with_bad.compress(raw))
        rows.append((1.0, (b - g) / (b + g), min(g, b) / (len(raw) + FRAME_BYTES)))
    return np.array(rows).reshape(-1, 3)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def fit(texts: list[str], good: list[bool], ridge: float = 0.01) -> QualityModel:
    """Train on labelled texts: every second one for the dictionaries, the others for the fit.

    Any number will do. Without texts of both labels nothing can be told apart, and every text
    scores the share of good ones, counted as if there had been one more of each label.
    """
    kinds = np.array(good, bool)
    samples = [[t.encode() for t, g in list(zip(texts, kinds))[::2] if g == kind and t] for kind in (True, False)]
    if not all(samples):
        odds = (kinds.sum() + 1) / (len(kinds) - kinds.sum() + 1)
        return QualityModel(b"", b"", (float(np.log(odds)), 0.0, 0.0))
    dictionaries = [_dictionary(sample) for sample in samples]
    x, y = _features(texts[1::2], *dictionaries), kinds[1::2].astype(float)
    weights = np.zeros(3)
    for _ in range(50):  # Newton steps
        p = _probability(x, weights)
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(3), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(*dictionaries, tuple(weights.tolist()))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 30_000) -> QualityModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); others are passed over. At
    most ``per_label`` documents of each label, picked by a hash of their id, and none longer
    than ``max_chars`` reach the driver, which bounds its memory.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = known.where("quality = 1").orderBy(order).limit(per_label).unionByName(
        known.where("quality = 0").orderBy(order).limit(per_label)
    )
    texts = id_and_text(docs, "doc_id", "text").where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality").toPandas()
    sample = sample.sort_values(["quality", "doc_id", "text"])
    return fit(sample.text.tolist(), (sample.quality == 1).tolist())


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that its whole text is good.

    Null texts count as empty; an empty text gets the score of text without any
    content of its own, which is low. Equal texts get equal scores.
    """

    def run(batches):
        for batch in batches:
            p = _probability(_features(batch["text"].to_pylist(), model.good, model.bad), np.array(model.weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, score double")
