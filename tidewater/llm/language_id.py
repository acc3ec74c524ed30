"""Language identification by a small convolutional network over bytes.

Each text is cut into windows of fixed length. Filters of several widths slide over a window's
embedded bytes, the highest response of each filter feeds a softmax over the languages, and a
text's languages are weighed over all its windows. The network is trained in numpy on windows
drawn from labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_texts, table

WINDOW = 256
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 8, 8
#: About how many labelled texts of each language the network is trained on, one window of each.
TEXTS_PER_LANGUAGE = 1000
#: About how many it is trained on at most; beyond 200 languages each has an equal, smaller share.
TRAINING_TEXTS = 200_000
EPOCHS, BATCH, RATE = 8, 64, 0.01
UNKNOWN = "und"


@dataclass
class Network:
    """``taps[k]`` maps an embedded byte to what it adds to filters k bytes before it."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.out_bias]

    def respond(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's highest response in each window, and where it is."""
        count, length = windows.shape
        embedded = np.take(self.embedding.T, windows.T.ravel(), 1)  # a byte of every window, then the next
        best, where = [], []
        for width, filters in zip(WIDTHS, self.filters):
            size = (length - width + 1) * count
            each = (filters.T @ embedded).reshape(width, FILTERS, -1)
            total = each[0, :, :size]
            for k in range(1, width):
                total += each[k, :, k * count : k * count + size]
            total = total.reshape(FILTERS, -1, count)
            best.append(total.max(1).T)
            if places:
                where.append(total.argmax(1).T)
        return np.concatenate(best, 1) + self.bias, np.concatenate(where, 1) if places else None

    def log_shares(self, windows: np.ndarray) -> np.ndarray:
        """log of each language's probability in each window."""
        scores = np.maximum(self.respond(windows)[0], 0) @ self.out + self.out_bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, in the order of ``weights``."""
        response, where = self.respond(windows, places=True)
        hidden = np.maximum(response, 0)
        scores = hidden @ self.out + self.out_bias
        shares = np.exp(scores - scores.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        shares[np.arange(len(labels)), labels] -= 1
        shares /= len(labels)
        back = (shares @ self.out.T) * (response > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        for i, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            change = np.zeros((EMBEDDING, width, FILTERS), np.float32)
            for k in range(width):
                read = np.take_along_axis(windows, where[:, own] + k, 1)  # only the best place of a filter has a part
                change[:, k] = np.einsum("nfe,nf->ef", self.embedding[read], back[:, own])
                tap = weights.reshape(EMBEDDING, width, FILTERS)[:, k]
                np.add.at(embedding, read, back[:, own, None] * tap.T)
            filters.append(change.reshape(EMBEDDING, -1))
        return [embedding, *filters, back.sum(0), hidden.T @ shares, shares.sum(0)]


def train(texts: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Fit a network to windows of text with Adam."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))
    normal = lambda *size: draw.normal(0, 0.3, size).astype(np.float32)
    flat = lambda *size: np.zeros(size, np.float32)
    features = FILTERS * len(WIDTHS)
    network = Network(languages, normal(256, EMBEDDING), [normal(EMBEDDING, w * FILTERS) for w in WIDTHS],
                      flat(features), normal(features, len(languages)), flat(len(languages)))
    windows = np.stack([np.frombuffer(t[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in texts]).astype(np.int64)
    labels = np.searchsorted(languages, labels)
    means, squares = [[np.zeros_like(w) for w in network.weights] for _ in range(2)]
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            part, step = order[at : at + BATCH], step + 1
            for w, g, m, s in zip(network.weights, network.gradients(windows[part], labels[part]), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def fit(labelled: DataFrame, seed: int = 7) -> Network | None:
    """Train on a random sample of ``labelled`` (``text``, ``lang``): one window from anywhere in each text.

    Rows without text or language don't count. ``None`` if none are left.
    """
    usable = labelled.select("text", "lang").filter("lang IS NOT NULL AND trim(text) <> ''")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    wanted = min(TEXTS_PER_LANGUAGE, TRAINING_TEXTS / len(sizes))
    start = 1 + F.floor(F.rand(seed) * F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    sample = usable.sampleBy("lang", {k: min(1.0, wanted / n) for k, n in sizes.items()}, seed)
    rows = sample.select(F.substring("text", start, F.lit(WINDOW)).alias("text"), "lang").limit(2 * int(wanted * len(sizes))).collect()
    rows = sorted((r.text.encode(), r.lang) for r in rows) or [(b"", k) for k in sizes]
    return train([text for text, _ in rows], [lang for _, lang in rows], seed)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def predict(texts: pa.StringArray, network: Network | None) -> list:
    """A language and its probability for each text; ``und`` and 0 without a letter (or network)."""
    raw = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    counts = np.array([-(-len(t) // WINDOW) for t in raw])
    ends = np.concatenate([[0], np.cumsum(counts)])
    windows = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(raw, counts.tolist())), np.uint8).reshape(-1, WINDOW)
    letters = np.zeros(256)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    usable = [has_letter(t) and network is not None for t in texts.to_pylist()]
    if not any(usable):
        return [[UNKNOWN] * len(raw), [0.0] * len(raw)]
    logs = np.concatenate([network.log_shares(windows[at : at + BATCH]) * letters[windows[at : at + BATCH]].sum(1, keepdims=True)
                           for at in range(0, len(windows), BATCH)])
    weight = np.array([letters[windows[a:b]].sum() for a, b in zip(ends, ends[1:])])
    mean = np.diff(np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, 0)])[ends], axis=0) / np.maximum(weight, 1)[:, None]
    shares = np.exp(mean - mean.max(1, keepdims=True))
    shares /= shares.sum(1, keepdims=True)
    found = [network.languages[i] for i in shares.argmax(1)]
    return [[x if ok else UNKNOWN for x, ok in zip(found, usable)], [float(x) if ok else 0.0 for x, ok in zip(shares.max(1), usable)]]


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of ``text``.

    A null text, an empty one and one without a letter are ``und`` with score 0. Of equally
    likely languages the first by name is predicted.
    """
    return map_texts(docs, lambda texts: predict(texts, network), "lang_pred string, score double")


def identified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, by a network that a third of the documents is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "lang", "text")
    network = fit(docs.filter(~F.col("held_out")))
    return identify(docs.drop("lang"), network)
