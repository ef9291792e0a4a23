"""Quality of a text by a linear-chain conditional random field over its lines.

Every line is good or bad. What speaks for it are shares of kinds of characters and lengths, of the line
itself and of its neighbours, and how labels follow each other. Forward-backward gives each line's
probability of being good; their mean, weighted by the lines' lengths, is the quality of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.sampling import held_out, training_sample
from fieldkit.llm.words import slices, utf8
from fieldkit.sources.tables import load

SAMPLE = 6000
CHARACTERS = 12_000_000
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b".,;:", b"!?", b"|", b"*#$%&",
         b"<>{}[]()=+~^@\\/_-", b"\"'`", bytes(range(128, 256))]


class Lines:
    """The lines of many texts in a row: ``features``, ``sizes`` in bytes, and where each text's lines start."""

    def __init__(self, texts: pa.Array) -> None:
        raw, offsets = utf8(texts)
        breaks = np.flatnonzero(raw == 10)
        edges = np.union1d(np.concatenate([offsets[:-1], breaks + 1]), offsets[-1:])
        begin, end = edges[:-1], edges[1:]
        self.starts = np.searchsorted(begin, offsets)
        self.sizes = end - begin
        if not len(begin):
            self.features = np.zeros((0, 3 * (len(KINDS) + 3) + 1))
            return
        shares = []
        for kind in KINDS:
            member = np.zeros(256, np.int32)
            member[list(kind)] = 1
            shares.append(np.add.reduceat(member[raw], begin) / self.sizes)
        words = shares[3] * self.sizes + 1
        own = np.stack([*shares, np.log1p(self.sizes) / 5, np.minimum(self.sizes / words / 10, 3), np.minimum(words, 50) / 25], axis=1)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        some = np.diff(self.starts) > 0
        before[self.starts[:-1][some]] = 0
        after[self.starts[1:][some] - 1] = 0
        self.features = np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)


def marginals(good: np.ndarray, follow: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of times each label follows each other.

    ``good`` is each line's log odds, ``follow`` the 2 x 2 log weights of neighbouring labels. All texts move
    on line by line together; those that have ended drop out."""
    local = np.stack([1 / (1 + np.exp(np.clip(good, -30, 30))), 1 / (1 + np.exp(-np.clip(good, -30, 30)))], axis=1)
    step, size = np.exp(follow), np.diff(starts)
    order = np.argsort(-size, kind="stable")
    first, size = starts[:-1][order], size[order]
    active = [int(np.searchsorted(-size, -t, side="left")) for t in range(int(size[0]) if len(size) else 0)]
    ahead, back = np.ones_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = local[at] * (ahead[at - 1] @ step if t else 0.5)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        right = local[at] * back[at]
        both = ahead[at - 1][:, :, None] * step * right[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        now = right @ step.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


class LineField:
    """Weights of the field: for the features of a line, and for neighbouring labels."""

    def __init__(self, lines: Lines, labels: np.ndarray, steps: int = 250, rate: float = 0.05) -> None:
        """Learn from texts whose lines all carry the text's label, by Adam on the conditional likelihood."""
        x, count = lines.features, np.diff(lines.starts)
        truth = np.repeat(labels, count).astype(float)
        bad_pairs, good_pairs = (np.maximum(count - 1, 0)[labels == k].sum() for k in (0, 1))
        wanted = np.array([[bad_pairs, 0], [0, good_pairs]], float)
        weights, follow = np.zeros(x.shape[1]), np.zeros((2, 2))
        m = v = np.zeros(len(weights) + 4)
        for step in range(1, steps + 1):
            found, pairs = marginals(x @ weights, follow, lines.starts)
            grad = np.concatenate([x.T @ (truth - found), (wanted - pairs).ravel()]) / len(x)
            grad -= 1e-4 * np.concatenate([weights, 10 * follow.ravel()])
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
            move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            weights, follow = weights + move[:-4], follow + move[-4:].reshape(2, 2)
        self.weights, self.follow = weights, follow

    def score(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of good lines of each text; 0 for empty ones."""
        good, _ = marginals(lines.features @ self.weights, self.follow, lines.starts)
        upto = np.concatenate([[0], np.cumsum(good * lines.sizes)])
        size = np.concatenate([[0], np.cumsum(lines.sizes)])
        total, share = size[lines.starts[1:]] - size[lines.starts[:-1]], upto[lines.starts[1:]] - upto[lines.starts[:-1]]
        return np.clip(share / np.maximum(total, 1), 0, 1)


def text_quality(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on).

    ``labelled`` has ``text`` and ``label`` (0 or 1); at most ``sample`` rows are learned from, whole texts of ``CHARACTERS`` in all.
    Null and empty texts score 0. Without labels all other texts score 0.5."""
    known = [(text, label) for text, label in training_sample(labelled, sample, CHARACTERS) if text and label in (0, 1)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    field = LineField(Lines(pa.array([t for t, _ in known])), np.array([y for _, y in known])) if known else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = Lines(part["text"])
                score = field.score(lines) if field else 0.5 * (np.diff(lines.starts) > 0)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, and whether the field could have learned from it."""
    docs = load(spark, tables, "documents", ["doc_id", "text"])
    labels = load(spark, tables, "labels", ["doc_id", "quality"]).where(~held_out() & F.col("quality").isNotNull())
    labels = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE)  # so few that they can be broadcast
    labelled = docs.join(F.broadcast(labels), "doc_id").select("doc_id", "text", F.col("quality").alias("label"))
    return text_quality(docs, labelled).select("doc_id", held_out().alias("held_out"), "score", "predicted")
