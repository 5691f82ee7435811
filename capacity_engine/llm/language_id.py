"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a window, each filter
keeps its strongest response, and a softmax over these gives the language. The
network is trained in numpy on a bounded sample of labelled windows and then
applied to every window of every text. Filter responses are sums of one table
entry per byte, so that a convolution is a few look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.llm.batches import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SLICE_BYTES = 1 << 19  # windows and places take twenty times the memory of the text
SAMPLE_ROWS = 5000
SPARE_ROWS = 20
EPOCHS = 5
BATCH = 64
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages[i]`` is the label of output i."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]  # one per width: (width, EMBEDDING, FILTERS)
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 1) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        filters = [draw.normal(0, 0.3, (width, EMBEDDING, FILTERS)).astype("f4") for width in WIDTHS]
        output = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype("f4")
        return cls(languages, draw.normal(0, 0.5, (256, EMBEDDING)).astype("f4"), filters, output, np.zeros(len(languages), "f4"))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]

    def byte_tables(self) -> list[np.ndarray]:
        """Per width and place in the filter, every byte's share of the responses."""
        return [np.einsum("bd,jdf->jbf", self.embedding, own) for own in self.filters]

    def train(self, windows: np.ndarray, labels: np.ndarray, rate: float = 0.005, seed: int = 1) -> None:
        """Adam on the cross-entropy; only the place of a filter's strongest response gets a gradient."""
        draw = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights()]
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                rows = order[start : start + BATCH]
                x = windows[rows]
                pooled, places = [], []
                for tables in self.byte_tables():
                    span = WINDOW - len(tables) + 1
                    response = sum(table[x[:, j : j + span]] for j, table in enumerate(tables))
                    places.append(response.argmax(1))
                    pooled.append(response.max(1))
                features = np.maximum(np.concatenate(pooled, 1), 0)
                error = _softmax(features @ self.output + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.output.T) * (features > 0)
                d_embedding, d_filters = np.zeros_like(self.embedding), []
                for k, (own, place) in enumerate(zip(self.filters, places)):
                    share = back[:, k * FILTERS : (k + 1) * FILTERS]
                    d_own = np.zeros_like(own)
                    for j in range(len(own)):
                        seen = np.take_along_axis(x, place + j, 1)
                        d_own[j] = np.einsum("nfd,nf->df", self.embedding[seen], share)
                        np.add.at(d_embedding, seen, share[:, :, None] * own[j].T[None])
                    d_filters.append(d_own)
                step += 1
                gradients = [d_embedding, *d_filters, features.T @ error, error.sum(0)]
                for weight, gradient, (mean, square) in zip(self.weights(), gradients, moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def predictor(self) -> WindowPredictor:
        return WindowPredictor(self)


class WindowPredictor:
    """Applies a trained network; two neighbouring bytes are looked up together."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.lookups = []  # per width: (place, table over byte pairs) or (place, table over bytes)
        for tables in network.byte_tables():
            pairs = [
                (j, (tables[j][:, None] + tables[j + 1][None]).reshape(-1, FILTERS)) for j in range(0, len(tables) - 1, 2)
            ]
            self.lookups.append((len(tables), pairs, [(len(tables) - 1, tables[-1])] if len(tables) % 2 else []))

    def probabilities(self, windows: np.ndarray, at_once: int = 256) -> np.ndarray:
        """One row of language probabilities per window."""
        out = []
        for start in range(0, len(windows), at_once):
            x = windows[start : start + at_once]
            pair = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            pooled = []
            for width, pairs, singles in self.lookups:
                span = WINDOW - width + 1
                response = np.take(pairs[0][1], pair[:, :span], axis=0)
                for j, table in pairs[1:]:
                    response += np.take(table, pair[:, j : j + span], axis=0)
                for j, table in singles:
                    response += np.take(table, x[:, j : j + span], axis=0)
                pooled.append(response.max(1))
            out.append(_softmax(np.maximum(np.concatenate(pooled, 1), 0) @ self.network.output + self.network.bias))
        return np.concatenate(out)


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def text_windows(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, side by side and padded with zeros, and the row that each belongs to."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    each = np.maximum(1, -(-np.diff(ends) // WINDOW))
    row = np.repeat(np.arange(len(texts)), each)
    start = ends[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
    at = start[:, None] + np.arange(WINDOW)
    windows = np.append(data, np.zeros(1, np.uint8))[np.minimum(at, len(data))]
    windows[at >= ends[row + 1][:, None]] = 0
    return windows, row


def rows_for_each(counts: list[int], total: int) -> int:
    """How many rows every language may give at most, so that all together give up to ``total``."""
    for done, count in enumerate(sorted(counts)):
        each = total // (len(counts) - done)
        if count > each:
            return each
        total -= count
    return max(counts)


def train_network(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Fit a network on one window of up to ``sample_rows`` rows with columns ``doc_id, text, lang``.

    Every language gives the same number of rows, or all it has if they are fewer, so that rare ones are learned too.
    The rows and the place of their window follow from a hash of the id, so that a rerun fits
    the same network. Null texts and languages take no part; without any rows left there is no network.
    """
    ticket = F.xxhash64("doc_id")
    windows = F.greatest(F.floor(F.length("text") / WINDOW), F.lit(1))
    window = F.substring(F.col("text"), (F.pmod(ticket, windows) * WINDOW + 1).cast("int"), F.lit(WINDOW))
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = dict(usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_rows).collect())
    if not counts:
        return None
    each = rows_for_each(list(counts.values()), sample_rows)
    # About twice the rows needed pass this range of tickets, so that all tasks together send little more than that.
    spread = 1 << 40
    ranges = [(lang, min(spread, (2 * each + SPARE_ROWS) * spread // count)) for lang, count in counts.items()]
    ticket_ranges = labelled.sparkSession.createDataFrame(ranges, "lang string, _range long")
    sample = (
        usable.join(F.broadcast(ticket_ranges), "lang")
        .where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(spread)) < F.col("_range"))
        .select(window.alias("text"), "lang", ticket.alias("ticket"))
        .toPandas()
        .sort_values(["ticket", "lang", "text"])
        .groupby("lang")
        .head(each)
    )
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    all_windows, row = text_windows(pa.array(sample["text"], pa.string()))
    first = np.flatnonzero(np.diff(row, prepend=-1))
    network = ByteNetwork.new(languages)
    network.train(all_windows[first], sample["lang"].map(languages.index).to_numpy())
    return network


def has_letter(text_col: str) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row: the language with the highest mean over all windows.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is no
    network. Repeated rows are judged alike; an empty table gives an empty result. Columns of
    ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if network is None:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        predictor = network.predictor()
        for batch in batches:
            found, scores = [], []
            for part in slices([pa.RecordBatch.from_arrays(list(batch), ["text", "has_letter"])], "text", SLICE_BYTES):
                windows, row = text_windows(part["text"])
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                means = np.add.reduceat(predictor.probabilities(windows), starts) / np.bincount(row)[:, None]
                known = part["has_letter"].to_numpy(zero_copy_only=False)
                found += [network.languages[best] if k else UNDETERMINED for best, k in zip(means.argmax(1), known)]
                scores += np.where(known, np.minimum(means.max(1), 1), 0).tolist()
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    judge = F.arrow_udf(judged, "lang_pred string, score double")  # only the text goes to Python, and none comes back
    result = judge(F.col("text"), has_letter("text"))
    return docs.select("*", result.alias("_judged")).select(*(F.col(f"`{c}`") for c in docs.columns), "_judged.lang_pred", "_judged.score")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id is kept out of training, to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
