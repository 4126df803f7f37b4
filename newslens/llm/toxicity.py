"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, a text the mean
of its words, each counted by the square root of how often it occurs, and a linear softmax over that mean tells toxic from clean.
Embeddings and softmax are trained together in NumPy.  A misspelt insult shares
most n-grams with the word it comes from, so it scores alike without ever having
been seen.

Both means and the softmax's input are linear, so after training a word is worth
one number and a text's score is the sigmoid of a mean of numbers.  Tasks score
whole texts at the speed of a dictionary look-up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from newslens.llm.common import id_and_text, labelled_sample

WORD = re.compile(r"\w+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordSettings:
    """``gain`` multiplies the mean embedding before the softmax: a text is toxic
    by a few words in a hundred, which a plain mean would drown.  ``padding`` is the
    number of neutral words added to every text, so that no single word decides
    about a short one."""

    bucket_bits: int = 16
    dim: int = 4
    shortest: int = 3
    longest: int = 5
    epochs: int = 5
    rate: float = 0.5
    gain: float = 30.0
    padding: int = 30
    seed: int = 7


def word_grams(words: list[str], s: SubwordSettings) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, positions) of all character n-grams of ``words``: where each is
    hashed to, and the position of its word.  A word's ends are marked by < and >,
    so every word has at least one."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    buckets, positions, mixed = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, s.longest + 1):
        mixed = mixed[:len(codes) - n + 1] * MULTIPLIER + codes[n - 1:]
        if n >= s.shortest:
            inside = left[:len(mixed)] >= n
            buckets.append((mixed[inside] * MULTIPLIER >> np.uint64(64 - s.bucket_bits)).astype(np.int64))
            positions.append(word[:len(mixed)][inside])
    return np.concatenate(buckets), np.concatenate(positions)


def text_features(text: str, s: SubwordSettings) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, weights) so that weights @ embeddings[buckets] is the text's mean."""
    bag = Counter(WORD.findall(text.lower()))
    if not bag:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    grams, word = word_grams(list(bag), s)
    share = np.sqrt(np.fromiter(bag.values(), float, len(bag)))
    weights = np.bincount(grams, (share / np.bincount(word))[word], 1 << s.bucket_bits)
    buckets = np.flatnonzero(weights)
    return buckets, (weights[buckets] / (share.sum() + s.padding)).astype(np.float32)


def train(examples: list[tuple[str, int]], s: SubwordSettings) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; return what each bucket adds to the
    log-odds of label 1, and the log-odds of an empty text.

    Without examples every text scores 0.5."""
    rng = np.random.default_rng(s.seed)
    emb = rng.normal(0, 0.1, (1 << s.bucket_bits, s.dim)).astype(np.float32)
    out = rng.normal(0, 0.1, (2, s.dim)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    emb_sum = np.full(1 << s.bucket_bits, 1e-6, np.float32)
    out_sum, bias_sum = np.full((2, 1), 1e-6, np.float32), np.full(2, 1e-6, np.float32)
    features = [text_features(text, s) for text, _ in examples]
    for epoch in range(s.epochs):
        rate = np.float32(s.rate * (1 - epoch / s.epochs))
        for k in rng.permutation(len(examples)):
            buckets, weights = features[k]
            weights = weights * np.float32(s.gain)
            rows = emb[buckets]
            mean = weights @ rows
            logits = out @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[examples[k][1]] -= 1
            back = error @ out
            emb_sum[buckets] += weights ** 2 * np.float32((back ** 2).mean())
            emb[buckets] = rows - (rate * weights / np.sqrt(emb_sum[buckets]))[:, None] * back
            grad = np.outer(error, mean)
            out_sum += (grad ** 2).mean(1, keepdims=True)
            out -= rate * grad / np.sqrt(out_sum)
            bias_sum += error ** 2
            bias -= rate * error / np.sqrt(bias_sum)
    return s.gain * (emb @ (out[1] - out[0])), float(bias[1] - bias[0])


def text_scorer(worth: np.ndarray, bias: float, s: SubwordSettings, keep_words: int = 300_000):
    """A function from a list of texts to their scores.  It remembers what words
    are worth, and starts afresh when it has met more than ``keep_words``."""
    known: dict[str, float] = {}

    def score(texts: list[str]) -> np.ndarray:
        if len(known) > keep_words:
            known.clear()
        bags = [Counter(WORD.findall(t.lower())) for t in texts]
        new = list(set().union(*bags).difference(known))
        if new:
            grams, word = word_grams(new, s)
            sums = np.bincount(word, worth[grams], len(new))
            known.update(zip(new, (sums / np.bincount(word, minlength=len(new))).tolist()))
        logits = np.full(len(texts), bias)
        for k, bag in enumerate(bags):
            share = np.sqrt(np.fromiter(bag.values(), float, len(bag)))
            total = share @ np.fromiter(map(known.__getitem__, bag), float, len(bag))
            logits[k] += total / (share.sum() + s.padding)
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_examples: int = 8000,
                    settings: SubwordSettings | None = None) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of label 1.

    ``labels`` has (doc_id, toxic); the model learns from at most ``max_examples``
    of its ``usable`` rows.  Null and empty texts, and texts without a word, score
    what the softmax gives a text about which nothing is known.  Repeated rows get
    equal scores; an empty table gives an empty result."""
    s = settings or SubwordSettings()
    examples = labelled_sample(docs, labels, "toxic", usable, max_examples)
    worth, bias = train(examples, s)
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(worth.astype(np.float32))
    slim = id_and_text(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = text_scorer(model.value, bias, s)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                scores = pa.array(scorer(part.column(1).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["doc_id", "score"])

    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(score, f"doc_id {id_type}, score double")
