"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and word beginnings, each hashed to a bucket. The
machine gives every bucket a weight and a short vector; two terms that occur together add the
product of their vectors. So it learns that a word is an insult only beside another one, such
as the mention of a group, which a sum of weights cannot express. It is trained in numpy on a
bounded sample of labelled texts and then applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.llm.batches import slices
from capacity_engine.llm.words import hash_words, scramble

BUCKET_BITS = 17
FACTORS = 4
BEGINNING_BYTES = 4
LEAST_EVIDENCE = 4.0
SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 20_000
EPOCHS = 8
BATCH = 64


def text_terms(texts: pa.StringArray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct term buckets of all texts, one text after the other, and where each text's terms start.

    The last entry of the second array is the number of all terms. ASCII punctuation separates words.
    With ``known``, one boolean per bucket, only terms of these buckets are given.
    """
    words = hash_words(texts, letters_only=True)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[_first_byte(texts) :]
    beginning = np.zeros(len(words.starts), np.uint64)
    for place in range(BEGINNING_BYTES):
        at = words.starts + place
        letter = data[np.minimum(at, len(data) - 1)].astype(np.uint64) if len(data) else at.astype(np.uint64)
        letter |= np.uint64(32) * ((letter >= 65) & (letter <= 90)).astype(np.uint64)
        beginning = beginning * np.uint64(256) + np.where(at < words.ends, letter, np.uint64(0))
    row = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.first))
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.concatenate([words.hashes >> shift, scramble(beginning + np.uint64(1)) >> shift]).astype(np.int64)
    rows = np.concatenate([row, row])
    if known is not None:
        kept = known[buckets]
        rows, buckets = rows[kept], buckets[kept]
    keys = np.unique((rows << BUCKET_BITS) + buckets)
    return keys & ((1 << BUCKET_BITS) - 1), np.searchsorted(keys >> BUCKET_BITS, np.arange(len(texts) + 1))


def _first_byte(texts: pa.StringArray) -> int:
    return int(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` between neighbouring ``starts``; an empty stretch gives 0."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        total[filled] = np.add.reduceat(values, starts[filled])
    return total


@dataclass
class FactorizationMachine:
    """A bias, and for every term bucket a weight, a vector and whether it takes part."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    known: np.ndarray

    @classmethod
    def new(cls, seed: int = 1) -> FactorizationMachine:
        vectors = np.random.default_rng(seed).normal(0, 0.05, (1 << BUCKET_BITS, FACTORS)).astype("f4")
        return cls(np.zeros(1, "f4"), np.zeros(1 << BUCKET_BITS, "f4"), vectors, np.zeros(1 << BUCKET_BITS, bool))

    def probabilities(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How likely each text is toxic; one without terms gets what the bias says."""
        own = self.vectors[terms]
        together = _sums(own, starts)
        pairs = (together**2).sum(1) - _sums((own**2).sum(1), starts)
        return _sigmoid(self.bias + _sums(self.weights[terms], starts) + pairs / 2)

    def train(self, terms: np.ndarray, starts: np.ndarray, labels: np.ndarray, rate: float = 0.1, shrink: float = 1e-3) -> None:
        """Minimize the logistic loss in small steps, each bucket at a pace set by its past gradients.

        Only terms whose share of toxic texts differs from that of all texts by ``LEAST_EVIDENCE`` standard errors take
        part. The others, most words of a language, would only add noise, the more of it the longer a text is.
        """
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        texts_with = np.bincount(terms, minlength=len(self.weights))
        toxic_with = np.bincount(terms, np.repeat(labels, np.diff(starts)), len(self.weights))
        known = np.abs(toxic_with - share * texts_with) > LEAST_EVIDENCE * np.sqrt(share * (1 - share) * texts_with)
        self.known = known
        sizes = _sums(known[terms].astype(np.int64), starts)
        terms, starts = terms[known[terms]], np.concatenate([[0], np.cumsum(sizes)])
        self.bias[0] = np.log(share / (1 - share))
        draw = np.random.default_rng(1)
        past_weights, past_vectors = np.full_like(self.weights, 1e-3), np.full_like(self.vectors, 1e-3)
        for _ in range(EPOCHS):
            order = draw.permutation(len(labels))
            for begin in range(0, len(order), BATCH):
                rows = order[begin : begin + BATCH]
                size = starts[rows + 1] - starts[rows]
                bounds = np.concatenate([[0], np.cumsum(size)])
                own = terms[np.repeat(starts[rows] - bounds[:-1], size) + np.arange(bounds[-1])]
                vectors = self.vectors[own]
                together = _sums(vectors, bounds)
                pairs = (together**2).sum(1) - _sums((vectors**2).sum(1), bounds)
                error = _sigmoid(self.bias + _sums(self.weights[own], bounds) + pairs / 2) - labels[rows]
                each = np.repeat(error, size)
                buckets, place = np.unique(own, return_inverse=True)
                to_weights = np.bincount(place, each, len(buckets)) + shrink * self.weights[buckets]
                by_pair = each[:, None] * (np.repeat(together, size, axis=0) - vectors)
                to_vectors = np.stack([np.bincount(place, column, len(buckets)) for column in by_pair.T], 1)
                to_vectors = to_vectors + shrink * self.vectors[buckets]
                past_weights[buckets] += to_weights**2
                past_vectors[buckets] += to_vectors**2
                self.weights[buckets] -= rate * to_weights / np.sqrt(past_weights[buckets])
                self.vectors[buckets] -= rate * to_vectors / np.sqrt(past_vectors[buckets])
                self.bias -= rate * error.mean()


def train_machine(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine | None:
    """Fit a machine on up to ``sample_rows`` texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Each label gives half of the sample, or all its rows if they are fewer, and the bias is then set back to the labels'
    true shares. The sample follows from a hash of the ids, so that a rerun fits the same machine. Null ids, texts and
    labels take no part, nor do texts of more than ``SAMPLE_CHARS`` characters. Without labelled rows there is no machine.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = dict(labels.groupBy("toxic").count().collect())
    each = max(sample_rows // 2, sample_rows - min(counts.get(0, 0), counts.get(1, 0)))
    spread = 1 << 40
    ticket = F.xxhash64("doc_id")
    chance = F.when(F.col("toxic") == 1, spread * each // max(counts.get(1, 0), 1)).otherwise(spread * each // max(counts.get(0, 0), 1))
    drawn = labels.where(F.pmod(ticket, F.lit(spread)) < chance)
    texts = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    schema = "ticket long, toxic int, terms array<int>"

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            terms, starts = text_terms(part["text"])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(terms, pa.int32()))
            yield pa.RecordBatch.from_arrays([part["ticket"], part["toxic"], lists], ["ticket", "toxic", "terms"])

    found = texts.join(F.broadcast(drawn), "doc_id").select(ticket.alias("ticket"), "toxic", "text").mapInArrow(terms_of, schema)
    sample = found.toPandas().sort_values(["ticket", "toxic"], kind="stable")
    if sample.empty:
        return None
    machine = FactorizationMachine.new()
    starts = np.concatenate([[0], np.cumsum(sample["terms"].map(len))]).astype(np.int64)
    toxic = sample["toxic"].to_numpy(np.float32)
    machine.train(np.concatenate(sample["terms"].to_list()).astype(np.int64), starts, toxic)
    machine.bias += np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)) - np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5))
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine | None) -> DataFrame:
    """Add ``score``, how likely ``text`` is toxic, and ``predicted``, 1 from a score of one half on and else 0.

    Null and empty texts get the score of a text without any telling word; without a machine all scores are 0. Repeated
    rows are judged alike, and an empty table gives an empty result. Columns of ``docs`` named like an added one are replaced.
    """
    if machine is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = pa.RecordBatch.from_arrays([texts], ["text"])
            scores = [machine.probabilities(*text_terms(part["text"], machine.known)) for part in slices([rows], "text")]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    judge = F.arrow_udf(judged, "double")
    return docs.withColumn("score", judge(F.col("text"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
