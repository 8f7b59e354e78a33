"""Document quality from trusted positives and unlabelled text alone.

Positive-unlabelled learning: documents known to be good are compared with a sample of all
documents, which holds good and bad ones.  With the share of good documents given (the class
prior), the risk of a classifier on the unknown bad ones can be estimated without bias; where the
estimate turns negative, which only overfitting does, the step goes back instead.

The classifier is a small neural network on measures of style taken over whole texts, so it is
the same for any language and topic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.llm.shingles import Words, slices

#: Documents of each kind that the classifier is fitted on at most.
SAMPLE = 10_000
_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "other": range(128, 256), "stop": b".,",
    "sign": b"!#$%&*+/<=>?@[\\]^_`{|}~", "mark": b"\"'()-:;", "line": b"\n", "space": b" \t\r\x0b\x0c",
}
MEASURES = [*_CLASSES, "words", "word_length", "distinct", "repeated", "commonest", "sign_words", "calm"]
#: Words of the stretches of which the worst one is measured too.
STRETCH = 32


def _table() -> np.ndarray:
    table = np.full(256, len(_CLASSES), np.uint8)
    for i, members in enumerate(_CLASSES.values()):
        table[list(members)] = i
    return table


_TABLE = _table()


def measures(texts: pa.Array) -> np.ndarray:
    """One row of style measures for each text; an empty or null text has zeros."""
    found = Words(texts)
    words, bounds = found.hashes, found.bounds
    out = np.zeros((len(texts), len(MEASURES)), np.float32)
    signs = _TABLE == list(_CLASSES).index("sign")
    for i, text in enumerate(texts):
        own = words[bounds[i] : bounds[i + 1]]
        if not len(own):
            continue
        data = np.frombuffer(text.as_buffer(), np.uint8)
        out[i, : len(_CLASSES)] = np.bincount(_TABLE[data], minlength=len(_CLASSES) + 1)[: len(_CLASSES)] / len(data)
        _, counts = np.unique(own, return_counts=True)
        sign_at = np.flatnonzero(signs[data])
        apart = np.diff(sign_at, prepend=-1)
        again = own[1:] == own[:-1]
        out[i, len(_CLASSES) :] = (
            np.log1p(len(own)), min(len(data) / len(own), 50) / 10, len(counts) / len(own) ** 0.9, again.mean() if len(again) else 0,
            counts.max() / len(own), min(1.0, (apart > 1).sum() / len(own)),
            np.mean(np.add.reduceat(again, np.arange(0, len(again), STRETCH)) > 4) if len(again) else 0)
    return out


class Network:
    """Two layers on standardised measures; gives the chance that a text is good."""

    def __init__(self, inputs: int, hidden: int = 24, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = [random.normal(0, inputs**-0.5, (inputs, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def logits(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layer = np.tanh(z @ self.weights[0] + self.weights[1])
        return layer @ self.weights[2] + self.weights[3], layer

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.inputs(x))[0]))

    def gradient(self, z: np.ndarray, layer: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * self.weights[2] * (1 - layer**2)
        return [z.T @ back, back.sum(0), layer.T @ slope, np.array([slope.sum()])]


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 3000, batch: int = 512,
        rate: float = 0.003, seed: int = 0) -> Network:
    """The network with the least non-negative unbiased risk (logistic loss).

    ``prior`` is the share of good documents among the unlabelled ones."""
    random = np.random.default_rng(seed)
    net = Network(positive.shape[1], seed=seed)
    net.mean, net.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = net.inputs(positive), net.inputs(unlabelled)
    first, second = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, rounds + 1):
        x, y = p[random.integers(0, len(p), batch)], u[random.integers(0, len(u), batch)]
        (a, la), (b, lb) = net.logits(x), net.logits(y)
        # risk of calling the unlabelled good, less the part that the good ones among them explain
        negative = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        good_a, good_b = 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b))
        if negative >= 0:
            slopes = prior * (good_a - 1) - prior * good_a, good_b
        else:
            slopes = prior * good_a, -good_b
        steps = [(g + h) / batch for g, h in zip(net.gradient(x, la, slopes[0]), net.gradient(y, lb, slopes[1]))]
        for i, g in enumerate(steps):
            g = g + 1e-4 * net.weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            net.weights[i] = net.weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return net


def _measured(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float32()))], ["m"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "m array<float>")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> Network | None:
    """A network for ``docs``, fitted on ``sample`` documents with label 1 and as many of any kind.

    Both samples are the documents with the smallest id hashes.  ``labels`` holds the ids and
    labels to learn from; the class prior is the mean label there, kept between 0.02 and 0.98.
    None if there are no labels of 1.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label)
    prior = known.agg(F.avg(label)).first()[0]
    if not prior:
        return None
    order = F.xxhash64(F.lit("sample"), id_col)
    chosen = known.where(F.col(label) == 1).orderBy(order).limit(sample).select(id_col)
    good = docs.join(F.broadcast(chosen), id_col, "left_semi")
    ids = docs.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(F.lit("any"), id_col)).limit(sample)
    some = docs.join(F.broadcast(ids), id_col, "left_semi")
    positive, unlabelled = (np.array([r.m for r in _measured(d, text).limit(2 * sample).collect()], np.float32) for d in (good, some))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, min(max(prior, 0.02), 0.98))


def quality_score(network: Network | None, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is good; 0.5 for all texts without a network."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if network is None:
            return pa.array(np.full(len(texts), 0.5))
        parts = [network.scores(measures(texts.slice(at, 1000))) for at in range(0, len(texts), 1000)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
