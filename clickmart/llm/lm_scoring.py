"""Log-probability of texts under a causal self-attention language model that is trained on the corpus.

Every word is encoded into all its subwords, and the attention model predicts
each subword from those before it, in overlapping windows that score every
subword once. A word's probability is the product of its subwords', mixed with
its plain frequency in the whole training corpus, which knows names and rare
words by heart.

The model learns from every training text. A few texts give all tasks a common
start; then every task learns from all the texts it holds, and the resulting
models are averaged. Which subwords exist, and how frequent words are, is
counted over all training texts too.

Words that make up at least ``FREQUENT`` of the corpus have a bounded number and
are sent to every task. All others are joined by a hash of the word.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.attention_model import END, UNSEEN, AttentionModel
from clickmart.llm.text_arrays import find_words, hash_words
from clickmart.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Least share of all tokens that makes a word frequent; at most 1 / FREQUENT words can be.
FREQUENT = 5e-7
#: Weight of a word's plain frequency beside the attention model.
COUNTED = 0.4
END_HASH = np.uint64(0x1B873593CC9E2D51)
_SLICE_BYTES = 2_000_000
_BLOCK = 1 << 14


class SubwordReader:
    """Turns texts into word hashes and subword ids, each text followed by an end token with an id of its own."""

    def __init__(self, ranks: str):
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, ranks.splitlines()))}
        self.end = max(tokens.values()) + 1
        # Each word is one piece, with the space before it; very long ones are cut, since merging takes more than linear time.
        self.encoding = tiktoken.Encoding("words", pat_str="(?s) [^ ]{0,63}|[^ ]{1,64}", mergeable_ranks=tokens, special_tokens={})
        self.opens = np.zeros(self.end, bool)
        self.opens[[rank for token, rank in tokens.items() if token[:1] == b" "]] = True

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all tokens and the offsets of each text in them; subword ids and the offsets of each token in them."""
        raw, starts, lengths, counts = find_words(texts, fold=True)
        hashes, first, which = np.unique(hash_words(raw, starts, lengths), return_index=True, return_inverse=True)
        # All distinct words are encoded in one go; a subword that starts with a space starts a word.
        sizes = lengths[first] + 1
        begins = np.cumsum(sizes) - sizes
        words = np.append(raw, np.uint8(0))[np.arange(sizes.sum()) + np.repeat(starts[first] - 1 - begins, sizes)]
        words[begins] = 32
        flat = np.array([*self.encoding.encode_ordinary(words.tobytes().decode("utf-8", "replace")), self.end], np.int32)
        begins = np.append(np.flatnonzero(self.opens[flat[:-1]]), len(flat) - 1)
        sizes = np.diff(begins, append=len(flat))

        offsets = counts + np.arange(len(counts))
        token = np.full(offsets[-1], len(hashes))
        token[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), np.diff(counts))] = which
        ends = np.concatenate(([0], np.cumsum(sizes[token])))
        at = np.arange(ends[-1]) + np.repeat(begins[token] - ends[:-1], sizes[token])
        return np.append(hashes, END_HASH)[token], offsets, flat[at], ends


def _slices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``_SLICE_BYTES`` of text each, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def _kept(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def train_model(texts: DataFrame, encoded: DataFrame, ranks: str, symbols: np.ndarray, counts: np.ndarray, first_texts: int, steps: int) -> AttentionModel:
    """Attention model of a table with a ``text`` column, whose subword ids ``encoded`` has in ``ids``: many texts a row, each with its end.

    ``symbols`` has the model's symbol for every subword id, ``counts`` the
    frequency of every symbol. The first ``steps`` run on about ``first_texts``
    texts, so that models can be averaged after all texts were learned from.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SubwordReader(ranks)
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([reader.read(part.column(0))[2].tobytes()], pa.binary())], ["ids"])

    def unpack(ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = symbols[np.frombuffer(ids, np.int32)]
        return found, np.concatenate(([0], np.flatnonzero(found == END) + 1))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, past, done = model.with_vector(model.vector()), seen, 0
        for batch in batches:
            for ids in batch.column(0):
                found, offsets = unpack(ids.as_py())
                past = own.train(found, offsets, seen=past, done=done)
                done += len(found)
        if done:
            values = own.vector()
            blocks = [values[i:i + _BLOCK].tobytes() for i in range(0, len(values), _BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([float(done)] * len(blocks)), pa.array(blocks, pa.binary())],
                                             ["block", "weight", "values"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        weights: dict[int, float] = {}
        for batch in batches:
            for block, weight, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + weight * np.frombuffer(values, np.float32).astype(np.float64)
                weights[block] = weights.get(block, 0) + weight
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([weights[b] for b in sums]),
                                              pa.array([(sums[b] / weights[b]).astype(np.float32).tobytes() for b in sums], pa.binary())],
                                             ["block", "weight", "values"])

    model = AttentionModel.new(counts)
    share = min(1.0, first_texts / max(counts[END], 1))
    sample = texts.where(F.rand(3) < share).select("text").mapInArrow(encode, "ids binary").toArrow()["ids"].to_pylist()
    seen = {name: float(part.mean()) for name, part in model.train(*unpack(b"".join(sample)), steps).items()} if sample else {}
    schema = "block int, weight double, values binary"
    refined = encoded.select("ids").mapInArrow(refine, schema).repartition("block").mapInArrow(average, schema).toArrow()
    blocks = dict(zip(refined["block"].to_pylist(), refined["values"].to_pylist(), strict=True))
    return model.with_vector(np.frombuffer(b"".join(blocks[i] for i in range(len(blocks))), np.float32)) if blocks else model


def score_texts(documents: DataFrame, training, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                first_texts: int = 2_000, steps: int = 400) -> DataFrame:
    """One row per document with its token counts, a plain word-frequency score and the model's score.

    ``training`` is a condition on ``documents`` that marks the texts to learn
    from; ``ranks`` is the content of a ``.tiktoken`` vocabulary file. Returns
    the id, ``trained``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score`` as log10.
    Null and empty texts are an end token alone; rows with null or repeated ids
    are scored like any other. Without training texts, all tokens are equally
    unknown to the counts and all subwords equally likely to the model.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                             F.coalesce(training, F.lit(False)).alias("trained"))
    learned = texts.where("trained")

    def rows(subword: bool | None, hashes, times, ids: list[bytes] | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([subword] * len(hashes), pa.bool_()), pa.array(hashes, pa.int64()), pa.array(times, pa.int64()),
                                           pa.array(ids, pa.binary()) if ids else pa.nulls(len(hashes), pa.binary())], ["subword", "hash", "n", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SubwordReader(ranks)
        subwords = np.zeros(reader.end + 1, np.int64)
        for part in _slices(batches):
            hashes, _, ids, _ = reader.read(part.column(0))
            subwords += np.bincount(ids, minlength=len(subwords))
            words, times = np.unique(hashes.view(np.int64), return_counts=True)
            yield rows(False, words, times)
            yield rows(None, [0], [len(ids)], [ids.tobytes()])
        seen = np.flatnonzero(subwords)
        yield rows(True, seen, subwords[seen])

    # Rows of words, of subwords and, where ``subword`` is null, of encoded texts.
    read = _kept(learned.select("text").mapInArrow(count, "subword boolean, hash long, n long, ids binary"))
    encoded = read.where("subword is null")
    both = _kept(read.where("subword is not null").groupBy("subword", "hash").agg(F.sum("n").alias("c")))
    counts = both.where("not subword").select("hash", "c")
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    bottom = total + 0.1 * (distinct + 1)
    common = counts.where(F.col("c") >= max(FREQUENT * total, 1)).orderBy("hash").toArrow()
    frequent, chances = common["hash"].to_numpy(), (common["c"].to_numpy() + 0.1) / bottom

    # Subwords of the training texts from frequent to rare; all others share one symbol.
    end = SubwordReader(ranks).end
    subwords = both.where(F.col("subword") & (F.col("hash") < end)).orderBy(F.desc("c"), "hash").toArrow()
    symbols = np.full(end + 1, UNSEEN, np.int32)
    symbols[subwords["hash"].to_numpy()] = np.arange(len(subwords)) + END + 1
    symbols[end] = END
    unseen = np.log(max(end - len(subwords), 1))
    ends = both.where(F.col("subword") & (F.col("hash") == end)).agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    model = train_model(learned, encoded, ranks, symbols, np.concatenate(([0, 0, ends], subwords["c"].to_numpy())), first_texts, steps)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SubwordReader(ranks)
        for part in _slices(batches, 1):
            hashes, offsets, ids, ends = reader.read(part.column(1))
            ids = symbols[ids]
            logs = model.log_chances(ids, ends[offsets]) - np.where(ids == UNSEEN, unseen, 0)
            logs = np.add.reduceat(logs, ends[:-1])
            words = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
            own, base = np.zeros(len(words)), np.zeros(len(words))
            plain = chances[at[known]]
            own[known] = np.log10((1 - COUNTED) * np.exp(logs[known]) + COUNTED * plain)
            base[known] = np.log10(plain)
            text = np.repeat(np.arange(len(part)), np.diff(offsets))
            places = pa.array(np.concatenate(([0], np.cumsum(np.bincount(text[~known], minlength=len(part))))), pa.int32())
            rare = pa.StructArray.from_arrays([pa.array(words[~known]), pa.array(logs[~known].astype(np.float32))], ["hash", "log"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(np.diff(offsets)), pa.array(np.bincount(text, known, len(part)).astype(np.int64)),
                 pa.array(np.bincount(text, base, len(part))), pa.array(np.bincount(text, own, len(part))), pa.ListArray.from_arrays(places, rare)],
                ["id", "trained", "n_tokens", "n_known", "base", "own", "rare"])

    kind = dict(texts.dtypes)["id"]
    scored = _kept(texts.mapInArrow(
        score, f"id {kind}, trained boolean, n_tokens long, n_known long, base double, own double, rare array<struct<hash:long,log:float>>")
        .withColumn("row", F.monotonically_increasing_id()))
    plain_chance = (F.coalesce("c", F.lit(0)) + 0.1) / float(bottom)
    mixed = (1 - COUNTED) * F.exp(F.col("log").cast("double")) + COUNTED * plain_chance
    # Frequent words are settled already, so the words joined here are never a large share of all.
    rest = (scored.select("row", F.inline("rare")).join(counts, "hash", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, 1).otherwise(0)).alias("more"), F.sum(F.log10(plain_chance)).alias("base_rest"), F.sum(F.log10(mixed)).alias("own_rest")))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "trained", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("base_rest", F.lit(0.0))).alias("base_score"),
        (F.col("own") + F.coalesce("own_rest", F.lit(0.0))).alias("score"))
