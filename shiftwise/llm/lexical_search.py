"""Exact ranked search for items among documents, by the words they share.

Documents are first reduced to the terms that some item asks for. Each task
then indexes its documents a chunk at a time. Within a chunk, documents that
resemble each other form clusters, and the posting list of a term falls into
one block for each cluster. A block's summary holds, for every term, the
greatest part that any of its documents gives it. An item's score for the
summary is therefore at least that for each document inside, and a block is
skipped only if even this bound misses the item's k-th best score so far.

Terms are looked up from rare to frequent. Once all terms that are left could
not lift a document into the best k, their lists are not opened at all.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm.tables import corpus_table, keep, workers_find_package
from shiftwise.llm.tokenizing import texts_of

#: Items are searched for in groups of so many items and terms (or a single item),
#: which bounds what every task is sent; a chunk holds so many numbers.
ITEMS_AT_ONCE, TERMS_AT_ONCE, _CHUNK = 256, 8192, 1 << 23
_SHARES = 64

_SEPARATORS = bytes(i for i in range(128) if chr(i) not in string.ascii_letters + string.digits)
_TO_TERMS = bytes.maketrans(_SEPARATORS + string.ascii_uppercase.encode(), b" " * len(_SEPARATORS) + string.ascii_lowercase.encode())


def terms_of(text: str) -> list[bytes]:
    """Stretches of ASCII letters, digits and other characters beyond ASCII,
    with A-Z in lower case."""
    return text.encode().translate(_TO_TERMS).split()


def _vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Each document's number of terms, and those in ``vocabulary`` with how
    often it holds them."""
    number = {term: i for i, term in enumerate(vocabulary)}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(text) for text in texts_of(batch.column(1))]
            sizes = np.array([len(terms) for terms in found], np.int64)
            known = np.fromiter(map(number.get, chain.from_iterable(found), repeat(-1)), np.int64, sizes.sum())
            place = np.repeat(np.arange(len(found)), sizes) * len(number) + known
            place, times = np.unique(place[known >= 0], return_counts=True)
            ends = np.searchsorted(place, np.arange(len(found) + 1) * len(number)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array((place % len(number)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], names=["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(apply, "doc_id long, n_terms long, terms array<int>, times array<int>")


class _Best:
    """The k best documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items)  # only scores above 0 count
        self.found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in range(n_items)]

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[item][0], ids), np.append(self.found[item][1], scores)
        first = np.lexsort((ids, -scores))[: self.k]
        self.found[item] = ids[first], scores[first]
        if len(first) == self.k:
            self.least[item] = scores[first[-1]]


def _clusters(parts: np.ndarray) -> np.ndarray:
    """A cluster for each row: the most similar of about sqrt(n) evenly spaced rows."""
    lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", parts, parts)), 1)
    centres = np.arange(0, len(parts), max(1, math.isqrt(len(parts))))
    return np.argmax(parts @ (parts[centres] / lengths[centres, None]).T, axis=1)


def search_chunk(ids: np.ndarray, parts: np.ndarray, weights: np.ndarray, best: _Best) -> int:
    """Bring ``best`` up to date with the documents ``ids``; returns how many
    scores were worked out.

    A document's score for an item is ``parts[document] @ weights[:, item]``,
    whole numbers that floats hold exactly. Terms come in the order in which
    their lists should be opened.
    """
    cluster = _clusters(parts * weights.max(1).astype(np.float32))
    by_cluster = np.argsort(cluster, kind="stable")
    ids, parts, cluster = ids[by_cluster], parts[by_cluster], cluster[by_cluster]
    # What a document can still reach that holds none of the terms before.
    left = np.cumsum((weights * parts.max(0)[:, None].astype(float))[::-1], axis=0)[::-1]
    seen, scored = np.zeros((weights.shape[1], len(ids)), bool), 0
    for term in range(len(weights)):
        items = np.flatnonzero((weights[term] > 0) & (left[term] >= best.least))
        postings = np.flatnonzero(parts[:, term]) if len(items) else items
        if not len(postings):
            continue
        starts = np.flatnonzero(np.diff(cluster[postings], prepend=-1))
        wanted = np.flatnonzero(weights[:, items].any(1))
        rows = parts[np.ix_(postings, wanted)]
        bounds = np.maximum.reduceat(rows, starts, axis=0).astype(float) @ weights[np.ix_(wanted, items)]
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(postings))))
        for i, item in enumerate(items):
            survivors = np.flatnonzero((bounds[:, i] >= best.least[item])[block] & ~seen[item, postings])
            if len(survivors):
                seen[item, postings[survivors]] = True
                scores = rows[survivors].astype(float) @ weights[wanted, item]
                scored += len(survivors)
                good = scores >= best.least[item]
                best.add(item, ids[postings[survivors[good]]], scores[good])
    return scored


def _search_group(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best documents for items given as (item_id, terms)."""
    vocabulary = sorted({term for _, terms in items for term in terms})
    number = {term: i for i, term in enumerate(vocabulary)}
    vectors = keep(_vectors(docs, vocabulary), "lexical_search")
    n, length = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    having = np.zeros(len(vocabulary))
    for term, documents in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        having[term] = documents
    value = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in having])
    order = np.lexsort((np.arange(len(value)), -value))
    place = np.argsort(order)
    weights = np.zeros((len(vocabulary), len(items)))
    for column, (_, terms) in enumerate(items):
        np.add.at(weights[:, column], [place[number[t]] for t in terms], [value[number[t]] for t in terms])
    item_ids, rows_at_once = [i for i, _ in items], max(64, _CHUNK // len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(item_ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                ids, sizes = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                row = np.repeat(np.arange(len(ids)), np.asarray(part.column(2).value_lengths()))
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                # A share of a term grows with its occurrences and falls with the document's length.
                norm = np.array([75 + 25 * int(size) * n // length for size in sizes], np.int64)
                parts = np.zeros((len(ids), len(vocabulary)), np.float32)
                parts[row, place[terms]] = 1_000_000_000 * times // (1000 * times + 12 * norm[row])
                search_chunk(ids, parts, weights, best)
        found = [(item, ids, scores) for item, (ids, scores) in zip(item_ids, best.found, strict=True) if len(ids)]
        if found:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([item for item, _, _ in found], [len(ids) for _, ids, _ in found]), pa.int64()),
                pa.array(np.concatenate([ids for _, ids, _ in found])),
                pa.array(np.concatenate([scores for _, _, scores in found]).astype(np.int64))], names=["item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def _in_groups(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, terms) of each row, in groups of bounded size."""
    group, held = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms = terms_of(text or "")
        if not terms:
            continue
        if len(group) == ITEMS_AT_ONCE or group and held + len(terms) > TERMS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append((item_id, terms))
        held += len(terms)
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``items`` (item_id, text) the ``k`` documents of ``docs``
    (doc_id, text) that score highest, and above 0.

    Scores are whole numbers: an item's terms, repeats included, each count by
    how rare they are, how often the document holds them and how long it is.
    Equal scores go to the smaller doc_id. Null texts have no terms, and an
    item without any has no rows. Documents without an id take no part. Rows
    that repeat a document are each ranked; items must have ids of their own.
    Other columns are ignored; of an empty table there are no rows.
    """
    spark = docs.sparkSession
    workers_find_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for group in _in_groups(items):
        found = found.unionByName(_search_group(docs, group, k))
    # Every task returns up to k rows an item. They are ranked in shares first, so no task sees those of all others.
    for by in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item, among all documents."""
    return rank_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
