"""Language of a text by a convolutional network over its bytes.

Texts are cut into windows of 256 bytes. Filters two and four bytes wide slide over each window, the
largest response of each filter goes through a softmax layer, and a text's languages are the mean over
its windows, weighted by their bytes. The network is trained in NumPy on labelled texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldkit.llm.sampling import held_out, training_sample
from fieldkit.llm.words import slices, utf8
from fieldkit.sources.tables import load

WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 16
SAMPLE = 6000
CHARACTERS = 4_000_000
EPOCHS = 6
UNKNOWN = "und"


def windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, padded with 0; the text and the used bytes of each row."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()) * WINDOW, np.uint8)
    out[np.arange(len(raw)) + np.repeat(first * WINDOW - offsets[:-1], sizes)] = raw
    used = np.minimum(sizes[text] - (np.arange(len(text)) - first[text]) * WINDOW, WINDOW)
    return out.reshape(-1, WINDOW), text, used


class ByteNetwork:
    """Filters of several widths over one-hot bytes, max pooling, and a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(labels))).astype(np.float32)

    def _responses(self, rows: np.ndarray) -> list[np.ndarray]:
        return [sum(f[k][rows[:, k:WINDOW - len(f) + 1 + k]] for k in range(len(f))) for f in self.filters]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def fit(self, rows: np.ndarray, target: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, batch: int = 64) -> None:
        """Adam on cross-entropy, with every language weighing the same."""
        weight = len(target) / len(self.labels) / np.maximum(np.bincount(target, minlength=len(self.labels)), 1)
        params = [*self.filters, self.out]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        random = np.random.default_rng(2)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), batch):
                pick = order[at:at + batch]
                x, y = rows[pick], target[pick]
                responses = self._responses(x)
                best = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error *= (weight[y] / len(y))[:, None].astype(np.float32)
                hidden = np.maximum(pooled, 0)
                back = (error @ self.out[:-1].T) * (pooled > 0)
                grads = []
                for i, f in enumerate(self.filters):  # only the place of the largest response learns
                    g = np.zeros_like(f)
                    part = back[:, i * FILTERS:(i + 1) * FILTERS]
                    for k in range(len(f)):
                        np.add.at(g[k], (x[np.arange(len(y))[:, None], best[i] + k], np.arange(FILTERS)[None, :]), part)
                    grads.append(g)
                grads.append(np.concatenate([hidden.T @ error, error.sum(axis=0, keepdims=True)]))
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def pairs(self) -> "ByteNetwork":
        """Sum the weights of neighbouring bytes in tables of byte pairs, for fewer look-ups per byte."""
        self.tables = [[(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) for k in range(0, len(f), 2)] for f in self.filters]
        return self

    def predict(self, rows: np.ndarray, batch: int = 256) -> np.ndarray:
        """Probability of each language for each window."""
        out = [np.zeros((0, len(self.labels)), np.float32)]
        for at in range(0, len(rows), batch):
            x = rows[at:at + batch].astype(np.intp)
            x = x[:, :-1] * 256 + x[:, 1:]
            pooled = []
            for f, tables in zip(self.filters, self.tables):
                n = WINDOW - len(f) + 1
                r = tables[0].take(x[:, :n], axis=0)
                for k, table in enumerate(tables[1:], 1):
                    r += table.take(x[:, 2 * k:2 * k + n], axis=0)
                pooled.append(r.max(axis=1))
            out.append(self._softmax(np.concatenate(pooled, axis=1)))
        return np.concatenate(out)


def train(sample: list[tuple[str, str]]) -> ByteNetwork | None:
    """A network for the labels in ``sample``; none without labelled text."""
    sample = [(text, label) for text, label in sample if any(c.isalpha() for c in text)]
    if not sample:
        return None
    labels = sorted({label for _, label in sample})
    rows, text, _ = windows(*utf8(pa.array([text for text, _ in sample])))
    target = np.array([labels.index(label) for _, label in sample])[text]
    network = ByteNetwork(labels)
    network.fit(rows, target)
    return network.pairs()


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, learn_from: Column | None = None, label_column: str = "lang", sample: int = SAMPLE,
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1), and the columns in ``keep`` as they are.

    ``docs`` has ``doc_id``, ``text`` and the labels; the network learns from at most ``sample`` labelled texts where
    ``learn_from`` holds, whole texts of ``CHARACTERS`` in all. Texts that are null or have no letter are ``und`` with score 0,
    and so are all texts where there is nothing to learn from."""
    labelled = docs.where(F.lit(True) if learn_from is None else learn_from).select("doc_id", "text", F.col(label_column).alias("label"))
    network = train(training_sample(labelled, sample, CHARACTERS))
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *keep)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*network.labels, UNKNOWN])
        for batch in batches:
            for part in slices(batch, "text"):
                rows, text, used = windows(*utf8(part["text"]))
                total = np.zeros((part.num_rows, len(network.labels) + 1))
                total[:, -1] = 1e-12
                np.add.at(total[:, :-1], text, network.predict(rows) * used[:, None])
                total[~part["lettered"].to_numpy(zero_copy_only=False), :-1] = 0
                best = total.argmax(axis=1)
                score = total.max(axis=1) / total.sum(axis=1)
                score[best == len(network.labels)] = 0
                yield pa.RecordBatch.from_arrays([part["doc_id"], names.take(pa.array(best)), pa.array(score), *(part[c] for c in keep)],
                                                 ["doc_id", "lang_pred", "score", *keep])

    read = docs.select(*dict.fromkeys(["doc_id", "text", *keep]), has_letter("text").alias("lettered"))
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), *(docs.schema[c] for c in keep)]
    return read.mapInArrow(predict, T.StructType([docs.schema["doc_id"], *fields]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, and whether the network could have learned from it."""
    docs = load(spark, tables, "documents", ["doc_id", "text", "lang"])
    return identify(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
