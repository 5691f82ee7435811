"""Token counts of whole texts for a byte-pair vocabulary, without making the tokens.

A text's symbols form a linked list, and every adjacent pair that the
vocabulary can join lies in a heap by rank. The lowest rank is popped and
joined, again and again; each join makes one token less. The number of tokens
is the number of symbols at the start less the number of joins.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_engine.llm.batches import slices

SPACE = "▁"
CACHED_CHUNKS = 600_000


class PairMerger:
    """Counts tokens for one SentencePiece byte-pair model with byte fallback.

    Texts are cut where no piece of the vocabulary reaches across: before a run
    of spaces and around line ends. Counts of such chunks are remembered, up to
    ``CACHED_CHUNKS`` of them at a time.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = {
            library.id_to_piece(i): -library.get_score(i)
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        }
        joined_words = any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ranks)
        self.chunks = re.compile(r"(?s).+" if joined_words else r"\n| +[^ \n]*|[^ \n]+")
        self.counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Number of tokens of one text; none for an empty text."""
        if not text:
            return 0
        chunks = self.chunks.findall(" " + text.replace(SPACE, " "))  # the library cannot tell the two apart either
        counts = self.counts
        try:
            return sum(map(counts.__getitem__, chunks))
        except KeyError:
            if len(counts) > CACHED_CHUNKS:
                counts.clear()
            for chunk in chunks:
                if chunk not in counts:
                    counts[chunk] = self.merge(chunk.replace(" ", SPACE))
            return sum(map(counts.__getitem__, chunks))

    def merge(self, chunk: str) -> int:
        """Tokens left when no adjacent pair can be joined any more."""
        ranks = self.ranks
        symbols: list[str | None] = list(chunk)
        # A character outside the vocabulary is written as its bytes, one token each.
        costs = [1 if symbol in ranks else len(symbol.encode()) for symbol in chunk]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        pairs = [
            (ranks[pair], left, pair) for left in range(len(symbols) - 1) if (pair := chunk[left : left + 2]) in ranks
        ]
        heapq.heapify(pairs)
        tokens = sum(costs)
        while pairs:
            _, left, pair = heapq.heappop(pairs)
            right = after[left]
            if symbols[left] is None or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been joined to something else since
            tokens -= costs[left] + costs[right] - 1
            symbols[left], symbols[right], costs[left] = pair, None, 1
            after[left] = right = after[right]
            if right < len(symbols):
                before[right] = left
                if (wider := pair + symbols[right]) in ranks:
                    heapq.heappush(pairs, (ranks[wider], left, wider))
            if (previous := before[left]) >= 0 and (wider := symbols[previous] + pair) in ranks:
                heapq.heappush(pairs, (ranks[wider], previous, wider))
        return tokens


@lru_cache(maxsize=1)
def _merger(model: bytes) -> PairMerger:
    """One merger for each Python worker, which keeps its remembered chunks from task to task."""
    return PairMerger(model)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the text's UTF-8 bytes (``n_bytes``) and tokens (``n_tokens``).

    Texts are counted whole, without begin, end or other special tokens; a null
    text counts as empty. Repeated rows are counted each, and an empty table gives no
    rows. Other columns of ``docs`` are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(model)
        for part in slices(batches, "text"):
            tokens = pa.array([merger.count(text or "") for text in part["text"].to_pylist()], pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part["id"], n_bytes, tokens], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(counted, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
