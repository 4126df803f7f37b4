"""Quality scores from compression.

Two Zstandard dictionaries are built, one from good and one from bad texts.  A
text compresses better with the dictionary of its own kind, so the difference of
the two sizes, divided by their sum, tells which kind it resembles.  Logistic
calibration on labelled texts that built neither dictionary turns the difference
into a probability.

Texts are compressed in blocks: a long text would otherwise soon refer to itself
rather than to the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from newslens.llm.common import id_and_text, labelled_sample


@dataclass(frozen=True)
class CompressionSettings:
    dictionary_bytes: int = 1 << 16
    block_bytes: int = 256
    segment: int = 64
    level: int = 3


def blocks(text: str, size: int) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + size] for i in range(0, len(data), size)]


def build_dictionary(texts: list[str], s: CompressionSettings) -> bytes:
    """A dictionary of what the texts share.  Too few texts to train on are taken
    as they are."""
    samples = [b for t in texts for b in blocks(t, s.block_bytes)]
    try:
        return zstandard.train_dictionary(s.dictionary_bytes, samples, k=s.segment, d=8, level=s.level).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:s.dictionary_bytes]


def size_difference(good: bytes, bad: bytes, s: CompressionSettings):
    """A function from a text to its blocks' mean of (bad - good) / (bad + good), the
    sizes under either dictionary; 0 for an empty text."""

    def compressor(data: bytes) -> zstandard.ZstdCompressor:
        d = zstandard.ZstdCompressionDict(data)
        d.precompute_compress(level=s.level)
        return zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False)

    with_good, with_bad = (compressor(d).compress for d in (good, bad))

    def difference(text: str) -> float:
        total, parts = 0.0, blocks(text, s.block_bytes)
        for part in parts:
            g, b = len(with_good(part)), len(with_bad(part))
            total += (b - g) / (b + g)
        return total / max(1, len(parts))

    return difference


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from difference to label, by Newton's
    method with a weak prior, so that separable labels keep it finite."""
    features = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    prior = np.diag([1e-4, 1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (p - y) + prior @ w
        curve = (features * (p * (1 - p))[:, None]).T @ features + prior
        w -= np.clip(np.linalg.solve(curve, gradient), -20, 20)
    return float(w[0]), float(w[1])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float


def train(examples: list[tuple[str, int]], s: CompressionSettings) -> QualityModel:
    """Every second example of either label builds the dictionaries, the others calibrate."""
    by_label = [[e for e in examples if e[1] == label] for label in (0, 1)]
    build, rest = ([e for group in by_label for e in group[k::2]] for k in (0, 1))
    good, bad = (build_dictionary([t for t, y in build if y == label], s) for label in (1, 0))
    difference = size_difference(good, bad, s)
    x = np.array([difference(t) for t, _ in rest], float)
    slope, offset = calibrate(x, np.array([y for _, y in rest], float))
    return QualityModel(good, bad, slope, offset)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_examples: int = 8000,
                   settings: CompressionSettings | None = None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of label 1.

    ``labels`` has (doc_id, quality); the model learns from at most
    ``max_examples`` of its ``usable`` rows.  Null and empty texts score as a text
    that resembles both kinds equally; without labels every text scores 0.5.
    Repeated rows get equal scores; an empty table gives an empty result."""
    s = settings or CompressionSettings()
    model = docs.sparkSession.sparkContext.broadcast(
        train(labelled_sample(docs, labels, "quality", usable, max_examples), s))
    slim = id_and_text(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        difference = size_difference(m.good, m.bad, s)
        for batch in batches:
            x = np.array([difference(t.as_py()) for t in batch.column(1)], float)
            p = 1 / (1 + np.exp(-np.clip(m.slope * x + m.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["doc_id", "score"])

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(score, f"doc_id {id_type}, score double")
