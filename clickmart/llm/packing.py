"""Pack tokenised documents into fixed-size training windows of near-equal fill.

Each document becomes token ids followed by an end token. Full windows are cut
off first. The rests, cut to at most a quarter window, are spread over as few
windows as can hold them by Karmarkar-Karp differencing: partial partitions
with opposing imbalances are merged until one is left, which puts the largest
load of one on the smallest of the other. If a window still exceeds the
capacity, one more is opened and the rests are spread again.

Every task packs the documents it reads, a few hundred at a time, so nothing is
shuffled and memory does not depend on the input's size.
"""

from __future__ import annotations

import heapq
import json
import sys
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.bpe import byte_letters

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents whose rests are spread over windows together.
GROUP = 500
#: Pieces of text whose ids a task keeps at a time.
CACHED_PIECES = 400_000
#: Splits text the way byte-level vocabularies expect: contractions, words, numbers and signs with one space before.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class ByteTokenizer(dict):
    """Byte-level tokenizer read from a ``tokenizer.json`` definition; maps space-separated pieces to id bytes."""

    def __init__(self, definition: str):
        import tiktoken

        super().__init__()
        parts = json.loads(definition)
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("this tokenizer definition is not a plain byte-level tokenizer")
        number = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        ranks = {bytes(number[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        """Ids of a piece and the single space before it; None if more white space surrounds that space."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        found = self[piece] = self._ids(" " + piece) if piece and not (piece[0].isspace() or piece[-1].isspace()) else None
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of special tokens become their ids."""
        if not any(x in text for x in self.special):
            first, *rest = text.split(" ")
            # No token spans a single space and the text before it, so such pieces can be encoded apart.
            pieces = [self[x] for x in rest]
            if None not in pieces and not first[-1:].isspace():
                return np.frombuffer(self._ids(first) + b"".join(pieces), "<u4")
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")


def spread(sizes: list[int], parts: int) -> list[list[int]]:
    """Split item numbers into ``parts`` lists of near-equal total size by multiway differencing.

    A partial partition lists its non-empty loads, heaviest first.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, loads = heapq.heappop(heap)
        _, _, others = heapq.heappop(heap)
        # The heaviest load of one meets the lightest of the other; with room left, that one is empty.
        alone, free = parts - len(others), parts - len(loads)
        met = [(a + b, x + y) for (a, x), (b, y) in zip(loads[alone:], reversed(others[free:]), strict=True)] if alone < len(loads) else []
        loads = sorted(loads[:alone] + others[:free] + met, key=itemgetter(0), reverse=True)
        lightest = loads[-1][0] if len(loads) == parts else 0
        heapq.heappush(heap, (lightest - loads[0][0], tie, loads))
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], window: int) -> list[list[int]]:
    """Item numbers per window, no window over its capacity."""
    parts = -(-sum(sizes) // window)
    while parts:
        windows = spread(sizes, parts)
        if max(sum(sizes[i] for i in items) for items in windows) <= window:
            return windows
        parts += 1
    return []


def cut_document(size: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then quarters of the rest."""
    rest = size // window * window
    quarter = max(1, window // 4)
    return [(at, window) for at in range(0, rest, window)] + [(at, min(quarter, size - at)) for at in range(rest, size, quarter)]


def pack_documents(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its window and offset.

    A null text is an empty document, which still has its end token. Rows with
    a null or repeated id are packed like any other. ``ids`` holds
    little-endian unsigned 32-bit integers. ``definition`` is the content of a
    byte-level ``tokenizer.json`` file.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(definition)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin in range(0, len(batch), GROUP):
                part = batch.slice(begin, GROUP)
                rows, sizes, loose = [], [], []
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(tokenizer.encode(text or ""), np.uint32(end_id)).astype("<u4")
                    for start, length in cut_document(len(ids), window):
                        row = [name, start, length, ids[start:start + length].tobytes(), len(ids), None, 0]
                        rows.append(row)
                        if length == window:
                            row[5] = sequence
                            sequence += 1
                        else:
                            loose.append(row)
                            sizes.append(length)
                for items in fill_windows(sizes, window):
                    offset = 0
                    for i in items:
                        loose[i][5:] = sequence, offset
                        offset += sizes[i]
                    sequence += 1
                columns = zip(*rows, strict=True)
                types = [part.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = dict(documents.dtypes)[id_col]
    return documents.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        pack, f"`{id_col}` {kind}, " + PIECES.removeprefix("long, "))
