"""Token counts under a unigram vocabulary, scored once per shared prefix.

A word's best segmentation comes from forward scores: the best score of each
prefix, from shorter prefixes and the pieces that end there. These depend on
nothing after the prefix, so words that share it share them. Sorted order
walks the trie of a batch's distinct words depth first: each word keeps the
scores of what it shares with the one before and computes only the rest. The
count at a word's last node is its number of tokens.

The pieces' probabilities are counted over the corpus, encoded once by the
merges that the vocabulary comes with.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log
from os.path import commonprefix
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.bpe_relations import read_ranks
from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import (
    SPLIT_PATTERN, cut_text, encoder, paused_collection, read_text, texts_of, tokenizer_folder,
)

_REMEMBERED = 600_000
_CHARS_AT_ONCE = 4_000_000


def piece_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """id and occurrences of every piece that byte-pair encoding finds in the
    texts of ``docs``; at most a row for each piece of the vocabulary."""
    workers_find_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, found = encoder(tokenizer_json).encode, np.zeros(0, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                counts = np.bincount(np.frombuffer(encode(text), "<u4"), minlength=len(found))
                counts[: len(found)] += found
                found = counts
        ids = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found[ids], pa.int64())], names=["id", "n"])

    return docs.select("text").mapInArrow(apply, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def log_probabilities(ranks: dict[bytes, int], counts: dict[int, int]) -> dict[bytes, int]:
    """Of every piece, from its occurrences and one more, in whole billionths,
    so that sums are exact and equal ones are found equal."""
    total = log(sum(counts.values()) + len(ranks)) if ranks else 0.0
    return {piece: round(1e9 * (log(counts.get(rank, 0) + 1) - total)) for piece, rank in ranks.items()}


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """``scores``, and minus infinity for endings of pieces that are none
    themselves. What is not in here ends no piece, nor does anything longer."""
    return {piece[i:]: -inf for piece in scores for i in range(len(piece))} | scores


def terminal_counts(words: set[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Number of tokens in each word's most probable segmentation; of equally
    probable ones, the one whose last piece is longest, and so on before it.

    ``scores`` come from ``with_endings``. A byte without a piece of its own
    costs as much as 20 rare pieces.
    """
    unknown = 20 * min((score for score in scores.values() if score > -inf), default=-1.0)
    best, tokens, counts, before, score_of = [0.0], [0], {}, b"", scores.get
    for word in sorted(words):
        shared = len(commonprefix([before, word]))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            found, count = best[end - 1] + unknown, tokens[end - 1] + 1
            for start in range(end - 1, -1, -1):
                score = score_of(word[start:end])
                if score is None:
                    break
                score += best[start]
                if score >= found:
                    found, count = score, tokens[start] + 1
            best.append(found)
            tokens.append(count)
        counts[word] = tokens[-1]
        before = word
    return counts


class TokenCounter:
    def __init__(self, scores: dict[bytes, float]):
        self.scores = with_endings(scores)
        self.split = regex.compile(SPLIT_PATTERN)
        # Words and tokens (the lower 32 bits) of what follows a space, for
        # pieces used of late: when half of the room is taken, those not used
        # since the last time are forgotten.
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _words(self, piece: str) -> list[bytes]:
        whole = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
        return [w.encode() for w in ([piece] if whole else self.split.findall(piece))]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each whole text."""
        cut = list(map(cut_text, texts))
        pieces = set().union(*(rest for _, rest in cut))
        if len(self.known) + len(pieces) > _REMEMBERED // 2:
            self.known, self.older = {}, self.known
        new = pieces - self.known.keys()
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        heads = {head: self._words(head) for head, _ in cut}
        words = {piece: self._words(" " + piece) for piece in new - again}
        counts = terminal_counts({w for found in (heads, words) for own in found.values() for w in own}, self.scores)

        def both(own: list[bytes]) -> int:
            return (len(own) << 32) + sum(map(counts.__getitem__, own))

        self.known.update((piece, both(own)) for piece, own in words.items())
        return [divmod(both(heads[head]) + sum(map(self.known.__getitem__, rest)), 1 << 32) for head, rest in cut]


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """Words and tokens of every row of ``docs`` (doc_id, text), by the log
    probabilities of the vocabulary's pieces.

    Null and empty texts have none; repeated rows are counted each; other
    columns are ignored.
    """
    workers_find_package(docs.sparkSession)
    run = uuid4().hex

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _counters:  # kept for this worker's next tasks
            _counters.clear()
            _counters[run] = TokenCounter(scores)
        counter = _counters[run]
        for batch in batches:
            texts, found, start, held = texts_of(batch.column(1)), [], 0, 0
            for i, text in enumerate(texts, 1):
                held += len(text)
                if held >= _CHARS_AT_ONCE or i == len(texts):
                    with paused_collection():
                        found += counter.count(texts[start:i])
                    start, held = i, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[k] for f in found], pa.int64()) for k in range(2))],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_words long, n_tokens long")


def counted_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Words and tokens of all documents, by how often each piece occurs in them."""
    docs, folder = corpus_table(spark, data_dir, "documents"), tokenizer_folder(tokenizers)
    counts = {r.id: r.n for r in piece_counts(docs, read_text(f"{folder}/byte_bpe_50k.json")).collect()}
    return token_counts(docs, log_probabilities(read_ranks(read_text(f"{folder}/byte_bpe_50k.tiktoken")), counts))
