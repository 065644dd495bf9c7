"""Interpolated modified Kneser-Ney n-gram model, counted and applied in Spark.

Counting: each task reduces its texts to distinct n-grams, dealt out by a hash
of all their words but the first. So the task that owns a shard sees every word
that stands before a shorter n-gram, whatever the corpus says most often, and
completes both lengths at once. It writes them, and deals out the little that
others need: which words may follow a context, and what is known of n-grams
shorter by two words. That repeats down to single words.

A table is an array of hashes in sorted order, with a byte for the numbers of a
rare n-gram; those of frequent ones are in a second, smaller array. An index
replaces the first bits of a hash, up to 16, and 24 more are kept (48 of single
words), so of a million unknown n-grams about one is taken for a known one.

Scoring: workers map the arrays into memory and find n-grams by binary search,
so only the pages that are needed are read, and all workers of a machine share
them. Arrays in a store that cannot be mapped are copied to the worker once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import texts_of
from shiftwise.runtime import run_folder

_U = np.uint64
_ID_BITS = (1 << 48) - 1
START, END = (xxh64_intdigest(mark) & _ID_BITS for mark in (b" start", b" end"))  # no word holds a space
_TOKENS_AT_ONCE = 1 << 20
_CHARS_A_SHARD = 1 << 24
_FREQUENT, _SAMPLED_CHARS = (1 << 16) - 2, 1 << 25
_OFTEN = 255  # in a table's byte: the numbers are in the second array
_SPREAD = _U(0x9E3779B97F4A7C15)
#: Of an n-gram: how often it occurs (kept for single words), and its adjusted
#: count (of the longest n-grams how often they occur, of others how many
#: different words precede them).
GRAMS = "grams"
#: Of n-grams that continue a context by a word: the sum of their adjusted
#: counts, and how many of these are 1, 2 and more.
CONTEXTS = "contexts"


class _WordIds(dict):
    def __missing__(self, word: bytes) -> int:
        found = xxh64_intdigest(word) & _ID_BITS
        if len(word) <= 64:
            if len(self) >= 500_000:
                self.clear()
            self[word] = found
        return found


_word_ids = _WordIds()


def tokens(text: str) -> np.ndarray:
    """48-bit ids of the lower-cased words (A-Z) and of the text's end."""
    words = text.encode().lower().split()
    return np.append(np.fromiter(map(_word_ids.__getitem__, words), _U, len(words)), _U(END))


def gram_hash(words: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams in the columns of ``words``: 56 bits, above 8 empty ones."""
    mixed = np.zeros(words.shape[1], _U)
    for ids in words:
        mixed = (mixed ^ ids) * _SPREAD
        mixed ^= mixed >> _U(32)
        mixed *= _U(0xD6E8FEB86659FD93)
        mixed ^= mixed >> _U(32)
    return mixed & ~_U(255)


def _token_runs(texts: Iterator[tuple[int, str]], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row of each token, and in columns the token after the ``order`` - 1
    before it, a bounded number at once."""
    rows, grams, held = [], [], 0
    for row, text in texts:
        ids = np.r_[np.full(order - 1, START, _U), tokens(text)]
        for i in range(0, len(ids) - order + 1, _TOKENS_AT_ONCE):
            n = min(_TOKENS_AT_ONCE, len(ids) - order + 1 - i)
            grams.append(np.stack([ids[i + j : i + j + n] for j in range(order)]))
            rows.append(np.full(n, row))
            held += n
            if held >= _TOKENS_AT_ONCE:
                yield np.concatenate(rows), np.concatenate(grams, axis=1)
                rows, grams, held = [], [], 0
    if held:
        yield np.concatenate(rows), np.concatenate(grams, axis=1)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, and where each distinct key starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, a place of each, and which of them stands where."""
    order, starts = _runs(hashes)
    at = np.empty(len(order), np.int64)
    at[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    return hashes[order[starts]], order[starts], at


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _pack(columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed with bytes of equal weight side by side."""
    planes = columns.astype("<u8", order="C").view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)
    return np.array(columns.shape, "<u8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    k, n = map(int, np.frombuffer(packed, "<u8", 2))
    planes = np.frombuffer(pa.decompress(packed[16:], 8 * k * n, "zstd"), np.uint8).reshape(k, 8, n)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8").reshape(k, n)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of sorted hashes: equal ranges, in order."""
    return ((hashes >> _U(32)) * _U(shards)) >> _U(32)


def _split(shard_of: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.r_[True, shard_of[1:] != shard_of[:-1], True]) if len(shard_of) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(shard_of[a]), slice(a, b)


def _write(folder: str, name: str, content: bytes) -> None:
    """Write a file that appears whole; a task that runs again replaces it."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write(content)
    store.move(unfinished, f"{path}/{name}")


def _map(folder: str, name: str) -> np.ndarray:
    """The bytes of that file, mapped into memory; none if it does not exist."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    if not store.get_file_info(f"{path}/{name}").size:
        return np.zeros(0, np.uint8)
    if isinstance(store, pyarrow.fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", np.uint8, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")  # the mapping outlives the file's name


def _write_table(folder: str, kind: str, n: int, shard: int, hashes: np.ndarray, facts: np.ndarray, low: np.ndarray) -> None:
    """A table of distinct ``hashes``, with ``low`` for each, and its ``facts`` where that says so."""
    keys = hashes * _SPREAD
    order = np.argsort(keys)
    keys, low = keys[order], low[order].astype(np.uint8)
    bits = min(max(1, len(keys).bit_length() - 4), 16)
    starts = np.searchsorted(keys >> _U(64 - bits), np.arange((1 << bits) + 1, dtype=_U))
    _write(folder, f"{kind}-{n}-{shard}", b"".join(
        part.tobytes() for part in (np.r_[bits, starts].astype("<u4"), *_kept_bits(keys, bits, n), low)))
    often = np.flatnonzero(low == _OFTEN)
    if len(often):
        _write(folder, f"{kind}-{n}-{shard}-often", np.vstack([often, facts[:, order[often]]]).astype("<i8").tobytes())


def _kept_bits(keys: np.ndarray, bits: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """What a table keeps of each key behind its first ``bits``: 16 bits to search by, and more to compare."""
    more = np.dtype("<u4" if n == 1 else "u1")
    return (keys >> _U(48 - bits)).astype("<u2"), (keys >> _U(48 - bits - 8 * more.itemsize)).astype(more)


class _Table:
    """A written table, mapped into memory."""

    def __init__(self, folder: str, kind: str, n: int, shard: int):
        content = _map(folder, f"{kind}-{n}-{shard}")
        self.n, self.bits = n, int(content[:4].view("<u4")[0]) if len(content) else 0
        if self.bits:
            head = 4 * ((1 << self.bits) + 2)
            self.starts = content[4:head].view("<u4")
            size = int(self.starts[-1])
            self.rest, self.low = content[head : head + 2 * size].view("<u2"), content[len(content) - size :]
            self.more = content[head + 2 * size : len(content) - size].view("<u4" if n == 1 else "u1")
            self.often = _map(folder, f"{kind}-{n}-{shard}-often").view("<i8").reshape(3 if kind == GRAMS else 5, -1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash and its byte, 0 if it is not there."""
        if not self.bits:
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        keys = hashes * _SPREAD
        bucket, (wanted, more) = (keys >> _U(64 - self.bits)).astype(np.int64), _kept_bits(keys, self.bits, self.n)
        at, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        last, high = len(self.rest) - 1, end
        for _ in range(int((end - at).max(initial=0)).bit_length()):
            middle = (at + high) >> 1
            less = (at < high) & (self.rest[np.minimum(middle, last)] < wanted)
            at, high = np.where(less, middle + 1, at), np.where(less, high, middle)
        while True:  # a few neighbours share these 16 bits
            there = np.minimum(at, last)
            same = (at < end) & (self.rest[there] == wanted)
            before = same & (self.more[there] < more)
            if not before.any():
                return there, np.where(same & (self.more[there] == more), self.low[there], 0).astype(np.int64)
            at = at + before


def discounts(having: list[int]) -> np.ndarray:
    """Chen and Goodman's three discounts from the number of entries that
    count 1, 2, 3 and 4; the usual fallback where a small corpus lacks some."""
    n1, n2, n3, n4 = having
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), i) for i, d in enumerate(found, 1))])


@dataclass
class NgramModel:
    """Where a trained model lies and its corpus-wide numbers."""

    folder: str
    order: int
    shards: int
    n_tokens: int = 0
    n_words: int = 0
    adjusted: dict[int, list[int]] = field(default_factory=dict)  # n -> sum of adjusted counts, how many are 1, 2, 3, 4, above 2

    def facts(self, kind: str, grams: np.ndarray) -> np.ndarray:
        """What is stored on the n-grams in the columns of ``grams``, a row for
        each fact of that kind; zeros if unknown."""
        hashes, first, at = _distinct(gram_hash(grams))
        longest = kind == GRAMS and len(grams) == self.order
        shard_of = _shard(gram_hash(grams[1:, first]) if longest else hashes, self.shards)
        by_shard = np.argsort(shard_of, kind="stable")
        found = np.zeros((2 if kind == GRAMS else 4, len(hashes)), np.int64)
        for shard, part in _split(shard_of[by_shard]):
            rows = by_shard[part]
            table = _mapped(self.folder, kind, len(grams), shard)
            there, low = table.find(hashes[rows])
            found[:, rows] = [low, low] if kind == GRAMS else [(low & 15) + 2 * (low >> 4), low & 15, low >> 4, 0 * low]
            often = np.flatnonzero(low == _OFTEN)
            if len(often):
                found[:, rows[often]] = table.often[1:, np.searchsorted(table.often[0], there[often])]
        return found[:, at]

    def log10(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per column of ``grams``, a token after those before it: its log10
        probability, whether it is known, and log10 probability by add-one
        word frequency."""
        if not self.n_tokens:
            zeros = np.zeros(grams.shape[1])
            return zeros, zeros > 0, zeros
        count, adjusted = self.facts(GRAMS, grams[-1:])
        chance = 1 / (self.n_words + 1)
        for n in range(1, self.order + 1):
            total, one, two, three, four, more = self.adjusted[n]
            cut = discounts([one, two, three, four])
            if n > 1:
                adjusted = self.facts(GRAMS, grams[-n:])[1]
                total, one, two, more = self.facts(CONTEXTS, grams[-n:-1])
            rest = np.where(total, (cut[1] * one + cut[2] * two + cut[3] * more) / np.maximum(total, 1), 1.0)
            chance = (adjusted - cut[np.minimum(adjusted, 3)]) / np.maximum(total, 1) + rest * chance
        return np.log10(chance), count > 0, np.log10((count + 1) / (self.n_tokens + self.n_words + 1))


_maps: dict[tuple[str, str, int, int], _Table] = {}


def _mapped(*table: str | int) -> _Table:
    if table not in _maps:
        if _maps and next(iter(_maps))[0] != table[0]:
            _maps.clear()
        _maps[table] = _Table(*table)
    return _maps[table]


def _frequent_words(texts: DataFrame, n_chars: int) -> np.ndarray:
    """Ids of frequent words, the commonest first, after the start of a text.

    Messages name these words by two bytes, and others by their ids. Nothing
    else depends on the choice, so a bounded sample of texts is enough for it.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, times = np.unique(np.concatenate([tokens(text) for text in texts_of(batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(times)], names=["word", "times"])

    words = texts.sample(min(1.0, _SAMPLED_CHARS / max(n_chars, 1)), seed=1).mapInArrow(counted, "word long, times long")
    found = words.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(_FREQUENT).collect()
    return np.array([START, *(row.word for row in found)], _U)


def _deal_grams(grams: np.ndarray, owners: np.ndarray, shards: int, frequent: np.ndarray, *sums: np.ndarray) -> Iterator[dict]:
    """Messages with distinct n-grams and what is summed of each, to the shards of the hashes ``owners``."""
    by_id = np.argsort(frequent)
    places = by_id[np.minimum(np.searchsorted(frequent[by_id], grams), len(frequent) - 1)]
    numbers = np.where(frequent[places] == grams, places + 1, 0)  # 0 for other words
    shard_of = _shard(owners, shards).astype(np.int64)
    order = np.argsort(shard_of << 32 | numbers[-1] << 16 | numbers[len(grams) // 2 - 1])  # similar ones compress well together
    for shard, part in _split(shard_of[order]):
        at = order[part]
        own = numbers[:, at]
        rare = grams[:, at][own == 0]
        own[-1] = np.diff(own[-1], prepend=0)
        yield {"shard": shard, "words": _pack(rare[None]), "numbers": _pack(np.vstack([own, *(values[at] for values in sums)]))}


def _dealt_grams(words: bytes, numbers: bytes, n: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = _unpack(numbers)
    rows[n - 1] = np.cumsum(rows[n - 1])
    grams = frequent[rows[:n] - 1]
    grams[rows[:n] == 0] = _unpack(words)[0].astype(_U)
    return grams, rows[n:]


def _deal_contexts(contexts: np.ndarray, adjusted: np.ndarray, shards: int) -> Iterator[dict]:
    """Messages on what continues each of the ``contexts``: n-grams of these adjusted counts."""
    hashes = gram_hash(contexts)
    by_hash, starts = _runs(hashes)
    hashes, adjusted = hashes[by_hash[starts]], adjusted[by_hash]
    one, two, more = (_sum_runs(held.astype(np.int64), starts) for held in (adjusted == 1, adjusted == 2, adjusted > 2))
    beyond = _sum_runs(adjusted, starts) - one - 2 * two
    for shard, part in _split(_shard(hashes, shards)):
        gaps = np.diff((hashes[part] >> _U(8)).astype(np.int64), prepend=0)
        yield {"shard": shard, "context": len(contexts), "numbers": _pack(np.vstack([gaps, beyond[part], one[part], two[part], more[part]]))}


def _shorter(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams without their first word, how often they occur, and after how many words."""
    by_hash, starts = _runs(gram_hash(grams[1:]))
    return grams[1:, by_hash[starts]], _sum_runs(counts[by_hash], starts), np.diff(np.append(starts, len(by_hash)))


def train(texts: DataFrame, order: int = 3) -> NgramModel:
    """A model of n-grams of up to ``order`` words, at least 2, of all rows of
    the one column ``texts``; null counts as empty."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    workers_find_package(spark)
    folder = run_folder(spark, "ngram_model")
    texts = texts.toDF("text")
    n_chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(16, n_chars // _CHARS_A_SHARD)
    frequent = _frequent_words(texts, n_chars)
    types = pa.schema([("shard", pa.int64()), ("context", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary()),
                       ("about", pa.list_(pa.int64()))])
    ddl = "shard long, context long, words binary, numbers binary, about array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_texts = ((0, text) for batch in batches for text in texts_of(batch.column(0)))
        for _, grams in _token_runs(all_texts, order):
            by_hash, starts = _runs(gram_hash(grams))
            grams, counts = grams[:, by_hash[starts]], np.diff(np.append(starts, len(by_hash)))
            for message in _deal_grams(grams, gram_hash(grams[1:]), shards, frequent, counts):
                yield pa.RecordBatch.from_pylist([message], types)

    def complete(shard: int, grams: np.ndarray, counts: np.ndarray, adjusted: np.ndarray) -> Iterator[dict]:
        """Writes n-grams of which all is known, and says what continues their contexts."""
        n = len(grams)
        facts = np.stack([counts if n == 1 else adjusted, adjusted])
        low = np.where((facts[0] == adjusted) & (adjusted < _OFTEN), adjusted, _OFTEN)
        _write_table(folder, GRAMS, n, shard, gram_hash(grams), facts, low)
        having = np.bincount(np.minimum(adjusted, 5), minlength=6)
        about = [n, counts.sum(), len(counts), adjusted.sum(), *having[1:5], having[3:].sum()]
        yield {"shard": shard, "about": [int(x) for x in about]}
        if n > 1:
            yield from _deal_contexts(grams[:-1], adjusted, shards)

    def write_contexts(shard: int, n: int, messages: pd.Series) -> None:
        rows = [_unpack(numbers) for numbers in messages]
        hashes = np.concatenate([np.cumsum(r[0]) for r in rows]).astype(_U) << _U(8)
        by_hash, starts = _runs(hashes)
        beyond, one, two, more = (_sum_runs(values[by_hash], starts) for values in np.concatenate([r[1:] for r in rows], axis=1))
        low = np.where((beyond == 0) & (one < 16) & (two < 15), one | two << 4, _OFTEN)
        _write_table(folder, CONTEXTS, n, shard, hashes[by_hash[starts]], np.stack([beyond + one + 2 * two, one, two, more]), low)

    def adder(n: int):
        def add(sent: pd.DataFrame) -> pd.DataFrame:
            """Adds up what a shard was told of n-grams of ``n`` words and of contexts."""
            shard = int(sent["shard"].iloc[0])
            out = [{"shard": shard, "about": about} for about in sent["about"].dropna()]
            for length, messages in sent.dropna(subset="context").groupby("context")["numbers"]:
                write_contexts(shard, int(length), messages)
            told = sent.dropna(subset="words")
            if len(told):
                parts = [_dealt_grams(words, numbers, n, frequent) for words, numbers in zip(told["words"], told["numbers"])]
                grams, sums = (np.concatenate(part, axis=1) for part in zip(*parts))
                by_hash, starts = _runs(gram_hash(grams))
                grams = grams[:, by_hash[starts]]
                counts, *adjusted = (_sum_runs(values[by_hash], starts) for values in sums)
                out += complete(shard, grams, counts, *(adjusted or [counts]))
                if n == order:  # every word before the next shorter ones is here as well
                    grams, counts, before = _shorter(grams, counts)
                    out += complete(shard, grams, counts, before)
                if len(grams) > 1:
                    grams, *sums = _shorter(grams, counts)
                    out += _deal_grams(grams, gram_hash(grams), shards, frequent, *sums)
            return pd.DataFrame([[row.get(c) for c in types.names] for row in out], columns=types.names).astype({"context": "Int64"})

        return add

    written = texts.mapInArrow(count, ddl)
    for n in (order, *range(max(order - 2, 1), 0, -1)):
        written = written.groupBy("shard").applyInPandas(adder(n), ddl)
    model = NgramModel(folder, order, shards, adjusted={n: [0] * 6 for n in range(1, order + 1)})
    about = written.where("about is not null").groupBy(F.col("about")[0]).agg(*(F.sum(F.col("about")[i]) for i in range(1, 9)))
    for n, n_tokens, n_words, *adjusted in about.collect():  # a row for each n
        model.adjusted[n] = adjusted
        if n == 1:
            model.n_tokens, model.n_words = n_tokens, n_words
    return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Every row of ``docs`` (doc_id, held_out, text) with its tokens, how many
    of them the model knows, and its log10 probabilities."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sums = np.zeros((4, n))
            for rows, grams in _token_runs(enumerate(texts_of(batch.column(2))), model.order):
                found, known, base = model.log10(grams)
                for total, values in zip(sums, (np.ones(len(rows)), known, base, found), strict=True):
                    total += np.bincount(rows, values, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)),
                 pa.array(np.full(n, model.n_tokens)), pa.array(sums[2]), pa.array(sums[3])],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        apply, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def train_and_score(docs: DataFrame, folds: int = 7, held_out: int = 2, order: int = 3) -> DataFrame:
    """Score all ``docs`` (doc_id, text) by a model of those outside one fold,
    with n-grams of up to ``order`` words.

    A row's fold is the CRC-32 of its id as text. Null texts count as empty
    and hold their end alone; a null id counts as empty text. Repeated rows
    count as often as they occur; other columns are ignored. If every row is
    held out, nothing is known and all scores are 0.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    docs = docs.select("doc_id", (fold == held_out).alias("held_out"), "text")
    return score(docs, train(docs.where("not held_out").select("text"), order))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a trigram model of six sevenths of them."""
    return train_and_score(corpus_table(spark, data_dir, "documents"))
