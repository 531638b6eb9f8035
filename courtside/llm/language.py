"""Language identification with a small convolutional network over bytes.

A window of bytes is embedded, filters of several widths slide over it, the
strongest response of each filter is kept (max pooling) and a softmax layer
turns these into language probabilities.  The network is trained in numpy on a
bounded sample; Spark tasks apply it to windows that cover every text whole and
average the probabilities of a text's windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.samples import class_sample
from courtside.llm.text import bounded_batches

# A multiple of every filter width, so that each filter's steps tile a window.
WINDOW = 480
WIDTHS = (2, 3, 5)
FILTERS = 16
EMBEDDING = 8
WINDOWS_AT_ONCE = 128
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights and the languages they were trained on."""

    languages: list[str]
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        filters = {w: normal(w * EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5) for w in WIDTHS}
        pooled = FILTERS * len(WIDTHS)
        return cls(
            languages, normal(256, EMBEDDING, scale=1.0), filters, np.zeros(pooled, np.float32),
            normal(pooled, len(languages), scale=pooled**-0.5), np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters.values(), self.bias, self.output, self.output_bias]

    def _responses(self, windows: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Responses of one width's filters, as one matrix product for each shift of the tiles."""
        n = len(windows)
        line = self.embedding[windows].reshape(-1)
        line = np.concatenate([line, np.zeros(width * EMBEDDING, np.float32)])
        for shift in range(width):
            tiles = line[shift * EMBEDDING :][: windows.size * EMBEDDING].reshape(-1, width * EMBEDDING)
            tiled = (tiles @ self.filters[width]).reshape(n, WINDOW // width, FILTERS)
            yield shift, tiled if shift == 0 else tiled[:, :-1]

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each window."""
        best = []
        for width in WIDTHS:
            best.append(np.maximum.reduce([tiled.max(axis=1) for _, tiled in self._responses(windows, width)]))
        return np.concatenate(best, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(np.tanh(self.pool(windows) + self.bias) @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy; only the winning place of each filter takes part."""
        n, best, places = len(windows), [], []
        for width in WIDTHS:
            value, place = np.full((n, FILTERS), -np.inf, np.float32), np.zeros((n, FILTERS), np.int64)
            for shift, tiled in self._responses(windows, width):
                top = tiled.argmax(axis=1)
                found = np.take_along_axis(tiled, top[:, None], axis=1)[:, 0]
                place = np.where(found > value, top * width + shift, place)
                value = np.maximum(value, found)
            best.append(value)
            places.append(place)
        hidden = np.tanh(np.concatenate(best, axis=1) + self.bias)
        error = softmax(hidden @ self.output + self.output_bias)
        error[np.arange(n), labels] -= 1
        error /= n
        back = (error @ self.output.T) * (1 - hidden**2)
        d_embedding, d_filters = np.zeros_like(self.embedding), []
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            bytes_there = windows[np.arange(n)[:, None, None], places[k][:, :, None] + np.arange(width)]
            seen = self.embedding[bytes_there].reshape(n, FILTERS, width * EMBEDDING)
            d_filters.append(np.einsum("nf,nfd->df", own, seen))
            spread = own[:, :, None] * self.filters[width].T[None]
            np.add.at(d_embedding, bytes_there.reshape(-1), spread.reshape(-1, EMBEDDING))
        return [d_embedding, *d_filters, back.sum(0), hidden.T @ error, error.sum(0)]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window and its text.  Windows cover a text; the last one of a long text ends with it."""
    sizes = np.diff(bounds)
    counts = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    latest = np.maximum(bounds[1:] - WINDOW, bounds[:-1])
    return np.minimum(bounds[:-1][owner] + step * WINDOW, latest[owner]), owner


def read_windows(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The windows' bytes with A to Z in lower case; past the end of a short text they are 0."""
    sight = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    windows = sight[starts].copy()
    room = bounds[1:][owner] - starts
    short = np.flatnonzero(room < WINDOW)
    windows[short] *= np.arange(WINDOW) < room[short, None]
    windows[(windows >= 65) & (windows <= 90)] += 32
    return windows


def _buffer(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    return np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8), bounds


def train_network(texts: list[str], languages: list[str], steps: int = 500, seed: int = 0) -> ByteNetwork:
    """Fit the network with Adam on windows cut to random lengths, so that short texts are learned too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    network = ByteNetwork.random(names, rng)
    if len(names) < 2:
        return network
    labels = np.searchsorted(names, languages)
    data, bounds = _buffer([t.encode() for t in texts])
    owner = np.arange(len(texts))
    windows = read_windows(data, bounds, bounds[:-1], owner)
    by_class = [np.flatnonzero(labels == k) for k in range(len(names))]
    first = [np.zeros_like(p) for p in network.parameters()]
    second = [np.zeros_like(p) for p in network.parameters()]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(by_class[k]) for k in rng.integers(0, len(names), 128)])
        length = np.exp(rng.uniform(np.log(12), np.log(WINDOW * 2), len(chosen)))
        batch = windows[chosen] * (np.arange(WINDOW) < length[:, None])
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(network.parameters(), network.gradients(batch, labels[chosen]), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return network


def fit_language_model(examples: DataFrame, per_language: int = 2500, seed: int = 0) -> ByteNetwork:
    """Train on at most about ``per_language`` texts of each ``lang``, one window from a seeded place in each.

    ``examples`` has ``doc_id``, ``text`` and ``lang``; rows without a letter or a language are left out.
    """
    usable = examples.where(F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    window = F.substring("text", place.cast("int"), F.lit(WINDOW))
    rows = class_sample(usable, "lang", per_language, seed).select(window.alias("text"), "lang").collect()
    rows.sort()
    return train_network([r["text"] for r in rows], [r["lang"] for r in rows], seed=seed)


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``certainty``.

    ``score`` is the mean probability of the predicted language over the text's
    windows, ``certainty`` the mean of each window's highest probability: it is high
    for a text in several known languages too.
    Texts that are NULL or hold no letter are ``und`` with both 0, as is
    everything if the network knows no language.  Repeated rows get a row each;
    an empty table gives no rows; all columns are kept, save earlier ones named
    like the new ones.
    """
    docs = docs.drop("lang_pred", "score", "certainty")
    columns = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "_text"):
            data, bounds = _buffer([t or b"" for t in batch["_text"].cast(pa.binary()).to_pylist()])
            starts, owner = text_windows(data, bounds)
            total = np.zeros((batch.num_rows, len(network.languages)))
            highest = np.zeros(batch.num_rows)
            for k in range(0, len(starts), WINDOWS_AT_ONCE):
                part = slice(k, k + WINDOWS_AT_ONCE)
                found = network.probabilities(read_windows(data, bounds, starts[part], owner[part]))
                np.add.at(total, owner[part], found)
                np.add.at(highest, owner[part], found.max(axis=1))
            windows = np.bincount(owner, minlength=batch.num_rows)
            mean = total / windows[:, None]
            lettered = np.array(batch["_lettered"].to_pylist(), bool)
            names = np.array(network.languages, object)[mean.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in columns),
                    pa.array(np.where(lettered, names, UNDETERMINED), pa.string()),
                    pa.array(np.where(lettered, np.minimum(mean.max(axis=1), 1.0), 0.0)),
                    pa.array(np.where(lettered, np.minimum(highest / windows, 1.0), 0.0)),
                ],
                names=[*columns, "lang_pred", "score", "certainty"],
            )

    if not network.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "certainty": F.lit(0.0)})
    text = F.col("text").cast("string")
    inputs = docs.withColumns({"_text": text, "_lettered": F.coalesce(text.rlike(r"\p{L}"), F.lit(False))})
    schema = docs.schema.add("lang_pred", "string").add("score", "double").add("certainty", "double")
    return inputs.mapInArrow(predict, schema)
