"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths is needed to plan the packing, and it has
no more entries than a sequence has tokens, however many documents there are.
The plan starts from the configuration linear program: how often to use each
pattern, a set of lengths that fills a sequence exactly, so that as many
sequences as possible are full and no length is used more often than it occurs.
Multiplicative weights solve it: every length has a price that rises with its use, and a
knapsack dynamic program finds the cheapest pattern. The counts are rounded
down, and what is left is packed best fit, longest first. The pieces then look up
their place by length and running number.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capacity_engine.llm.batches import slices
from capacity_engine.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
CACHED_WORDS = 600_000
WORDS_AT_ONCE = 2048  # the tokenizer's answer takes a hundred times the memory of the ids in it
CLOSING_MARK = r"(\pL)([.,;:!?](?: |$))"
PRICE_ROUNDS = 200
PRICE_STEP = 0.3
ROWS_PER_CELL = 1024
PIECE_COLUMNS = ("piece", "start", "length", "ids_crc32")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, put together from remembered words.

    Holds for tokenizers that never join characters across a space or line end. Where the tokenizer
    also keeps letters and closing punctuation apart and ignores case, "Word," costs no more than "word" did.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = self.unsplit = Tokenizer.from_str(tokenizer)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        whole, word, mark = self._recall(["Word,", "word", ","])
        self.has_parts = whole == word + mark
        if self.has_parts:
            self.unsplit = _without_patterns(self.tokenizer, tokenizer)

    def _recall(self, words: list[str]) -> list[bytes]:
        """The ids of different words; those that did not occur for long are forgotten."""
        if len(self.words) > CACHED_WORDS // 2:
            self.words, self.older = {}, self.words
        new = []
        for word in set(words) - self.words.keys():
            if known := self.older.get(word):
                self.words[word] = known
            else:
                new.append(word)
        letters = {word for word in new if word.isascii() and word.isalpha()}
        for tokenizer, own in ((self.unsplit, list(letters)), (self.tokenizer, [word for word in new if word not in letters])):
            for start in range(0, len(own), WORDS_AT_ONCE):
                some = own[start : start + WORDS_AT_ONCE]
                for word, encoding in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                    self.words[word] = array("I", encoding.ids).tobytes()
        return list(map(self.words.__getitem__, words))

    def encode(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of every text; a null text has none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if self.has_parts:
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), CLOSING_MARK, r"\1 \2")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        ids = self._recall(words.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = words.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - sizes[which])
        found = flat[np.repeat(shift, sizes[which]) + np.arange(ends[-1] if len(ends) else 0)]
        borders = np.append(0, ends)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for start, stop in zip(borders, borders[1:]):
            yield found[start:stop].tobytes()


def _without_patterns(tokenizer: Tokenizer, description: str) -> Tokenizer:
    """The tokenizer without normalizing and splitting, for words of ASCII letters in lower case, which need neither.

    Both share one vocabulary in memory.
    """
    parts = json.loads(description)
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps:
        parts["pre_tokenizer"]["pretokenizers"] = [step for step in steps if step["type"] != "Split"]
    parts |= {"normalizer": None, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
    unsplit = Tokenizer.from_str(json.dumps(parts))
    unsplit.model = tokenizer.model
    unsplit.add_tokens([token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())])
    return unsplit


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its remembered words from task to task."""
    return WordEncoder(tokenizer)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of every document: ``piece, start, length, ids_crc32`` and its ``token_ids``.

    A document is its token ids and one closing ``END_OF_TEXT``, so an empty or null text
    still makes a piece of one token. Documents of up to ``capacity`` tokens are one piece;
    longer ones are cut into full pieces and a shorter last one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core already
        encoder = _encoder(tokenizer)
        for part in slices(batches, "text"):
            rows = []
            for row, ids in enumerate(encoder.encode(part["text"])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own), own))
            row, piece, start, length, crc, own = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"].take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                    pa.array(own, pa.binary()),
                ],
                ["id", *PIECE_COLUMNS, "token_ids"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, token_ids binary"
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def cheapest_pattern(prices: np.ndarray) -> Counter[int]:
    """The lengths that fill a sequence exactly at the lowest total price; ``prices[n]`` is that of length n."""
    capacity = len(prices) - 1
    cost = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, int)
    for filled in range(1, capacity + 1):
        totals = cost[filled - 1 :: -1] + prices[1 : filled + 1]
        last[filled] = totals.argmin() + 1
        cost[filled] = totals[last[filled] - 1]
    pattern: Counter[int] = Counter()
    if np.isfinite(cost[capacity]):
        while capacity:
            pattern[int(last[capacity])] += 1
            capacity -= last[capacity]
    return pattern


def full_patterns(counts: np.ndarray) -> list[tuple[Counter[int], float]]:
    """Patterns and how often to use each, near the optimum of the linear program, never over ``counts``."""
    prices = np.divide(1.0, counts, out=np.full(len(counts), np.inf), where=counts > 0)
    used = np.zeros(len(counts))
    chosen = []
    for _ in range(PRICE_ROUNDS):
        pattern = cheapest_pattern(prices)
        if not pattern:
            break
        lengths = np.array(list(pattern))
        needs = np.array(list(pattern.values()))
        times = (counts[lengths] / needs).min()
        prices[lengths] *= 1 + PRICE_STEP * times * needs / counts[lengths]
        used[lengths] += times * needs
        chosen.append((pattern, times))
    overuse = max(1.0, np.divide(used, counts, out=np.zeros(len(counts)), where=counts > 0).max())
    return [(pattern, times / overuse) for pattern, times in chosen]


def best_fit(counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Pack what ``counts`` holds, longest first and always the longest that still fits.

    A pattern is used as often as its lengths last, so that the work does not
    depend on the number of pieces.
    """
    left = counts.copy()
    while left.any():
        lengths = np.flatnonzero(left)
        free, pattern, at = len(counts) - 1, Counter(), len(lengths)
        while free and (at := min(at, int(np.searchsorted(lengths, free, "right")))):
            at -= 1
            fits = min(free // lengths[at], left[lengths[at]])
            pattern[int(lengths[at])] = int(fits)
            free -= fits * lengths[at]
        times = min(int(left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= times * n
        yield pattern, times


def plan_sequences(counts: np.ndarray) -> list[tuple[Counter[int], int]]:
    """Patterns and how often each is used, covering ``counts[n]`` pieces of every length n exactly."""
    left = counts.astype(np.int64)
    plan = [(pattern, int(times)) for pattern, times in full_patterns(left) if times >= 1]
    for pattern, times in plan:
        for length, n in pattern.items():
            left[length] -= times * n
    return plan + list(best_fit(left))


def _places(plan: list[tuple[Counter[int], int]]) -> np.ndarray:
    """A column per run of equal pieces: length, first running number, first sequence, pieces in each, offset."""
    next_number: Counter[int] = Counter()
    runs, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length, n in pattern.items():
            runs.append((length, next_number[length], sequence, n, offset))
            next_number[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add to every piece its ``sequence_id`` and its ``offset`` there; pieces fill sequences gapless from 0.

    ``pieces`` has a ``length`` of 1 to ``capacity``; it is read several times
    and should be a stored table. Repeated rows are packed each, and an
    empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    mark = F.xxhash64(*(c for c in pieces.columns if c != "token_ids"))  # their checksum will do, and is read faster
    sized = pieces.withColumn("_cell", F.pmod(mark, F.lit(pieces.count() // ROWS_PER_CELL + 1)))
    cells = sized.groupBy("length", "_cell").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in cells.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    length, first, sequence, each, offset = _places(plan_sequences(histogram))

    def placed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        starts = (length << 44) + first
        for batch in batches:
            own, number = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch)
            run = np.searchsorted(starts, (own << 44) + number, "right") - 1
            since = number - first[run]
            found = [sequence[run] + since // each[run], offset[run] + since % each[run] * own]
            yield pa.StructArray.from_arrays([*map(pa.array, found)], ["sequence_id", "offset"])

    # Pieces of one length are numbered in cells, each of which starts where the one before it ends.
    earlier = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        cells.select("length", "_cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")), "piece-cells"
    )
    in_cell = F.row_number().over(Window.partitionBy("length", "_cell").orderBy(mark)) - 1
    numbered = (
        sized.withColumn("_in_cell", in_cell)
        .join(starts, ["length", "_cell"])
        .select(*pieces.columns, (F.col("_start") + F.col("_in_cell")).alias("_number"))
    )
    place = F.arrow_udf(placed, "sequence_id long, offset long")  # only lengths and numbers go to Python, not the tokens
    found = numbered.select("*", place("length", "_number").alias("_place"))
    return found.select(*(F.col(f"`{c}`") for c in pieces.columns), "_place.sequence_id", "_place.offset")
