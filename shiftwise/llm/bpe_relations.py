"""Byte-level BPE as relational queries, run by DuckDB inside each partition.

A word is a set of rows (word, position, token). A recursive query joins
neighbouring rows with the merge table, contracts each word's leftmost pair of
least rank, and repeats until no pair is left. Decoding joins tokens with the
vocabulary and aggregates their bytes in order. Spark deals out the documents;
every query sees a bounded number of words or tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import SPLIT_PATTERN, cut_text, paused_collection, read_text, texts_of, tokenizer_folder

_BYTES_A_QUERY = 400_000
_IDS_A_QUERY = 2_000_000
_REMEMBERED = 600_000

# Positions count through all words, and every row knows its right neighbour, so a step needs no sorting: find each
# word's least (rank, position), look up what follows the token that vanishes, and update the rows it touches.
CONTRACT_PAIRS = """
with recursive bpe(done, word, pos, id, next_pos, next_id) as (
    select false, word, pos, id, nullif(next_pos, -1), nullif(next_id, -1) from symbols
    union all
    (with pairs as materialized (
        select word, pos, id, next_pos, next_id, m.merged::long * 4294967296 + pos as key
        from bpe left join merges m on m.first = id and m.second = next_id
        where not done
    ),
    least as materialized (
        select word, min(key) as key, arg_min(next_pos, key) as gone from pairs group by word
    ),
    contractions as materialized (
        select l.word, (l.key // 4294967296)::int as merged, (l.key % 4294967296)::int as kept, l.gone,
            p.next_pos as after_pos, p.next_id as after_id
        from least l left join pairs p on p.pos = l.gone
    )
    select merged is null, word, pos, case when pos = kept then merged else id end,
        case when pos = kept then after_pos else next_pos end,
        case when pos = kept then after_id when next_pos = kept then merged else next_id end
    from pairs join contractions using (word)
    where pos is distinct from gone)
)
select word, id from bpe where done order by pos
"""

DECODE = """
select doc, string_agg(bytes, '' order by pos) as bytes
from ids join vocabulary using (id)
group by doc
"""


def read_ranks(ranks: str) -> dict[bytes, int]:
    """Lines of base64 bytes and rank, as in a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}


class RelationalBpe:
    """Encoder and decoder over the tables of one rank file."""

    def __init__(self, ranks: str):
        self.ranks = read_ranks(ranks)
        self.split = regex.compile(SPLIT_PATTERN)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pieces: dict[str, bytes] = {}
        pairs = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", **dict(zip(("first", "second", "merged"), np.array(pairs, np.int32).reshape(-1, 3).T)))
        self._table("vocabulary", id=list(self.ranks.values()), bytes=[t.decode("latin-1") for t in self.ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given").fetchall()
        self.db.unregister("given")

    def _contract(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(w) for w in words], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        pos = np.arange(len(ids), dtype=np.int32)
        next_pos, next_id, last = pos + np.int32(1), np.roll(ids, -1), np.cumsum(lengths) - 1
        next_pos[last] = next_id[last] = -1
        self._table("symbols", word=np.repeat(np.arange(len(words), dtype=np.int32), lengths), pos=pos, id=ids,
                    next_pos=next_pos, next_id=next_id)
        found = self.db.execute(CONTRACT_PAIRS).fetchnumpy()
        ids = found["id"].astype("<u4").tobytes()
        ends = (4 * np.searchsorted(found["word"], np.arange(len(words) + 1))).tolist()
        return [ids[a:b] for a, b in pairwise(ends)]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word, 4 bytes each; one that is a token itself is done."""
        distinct = set(words)
        found = {w: self.ranks[w].to_bytes(4, "little") for w in distinct & self.ranks.keys()}
        batch, held = [], 0
        for word in distinct - self.ranks.keys():
            batch.append(word)
            held += len(word)
            if held >= _BYTES_A_QUERY:
                found |= zip(batch, self._contract(batch))
                batch, held = [], 0
        if batch:
            found |= zip(batch, self._contract(batch))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; each distinct piece is encoded once."""
        cut = [(head, [" " + p for p in rest]) for head, rest in map(cut_text, texts)]
        unknown = {p for head, rest in cut for p in (head, *rest)} - self.pieces.keys()
        if len(self.pieces) + len(unknown) > _REMEMBERED:
            unknown = {p for head, rest in cut for p in (head, *rest)}
            self.pieces.clear()
        words = {
            p: [p.encode()] if p[:1] == " " and p[1:].isalpha() else [w.encode() for w in self.split.findall(p)]
            for p in unknown
        }
        ids = self.encode_words([w for own in words.values() for w in own])
        for piece, own in words.items():
            self.pieces[piece] = ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own])
        get = self.pieces.__getitem__
        return [np.frombuffer(get(head) + b"".join(map(get, rest)), "<u4") for head, rest in cut]

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        lengths = [len(d) for d in documents]
        self._table("ids", doc=np.repeat(np.arange(len(documents)), lengths), pos=np.arange(sum(lengths)),
                    id=np.concatenate([*documents, np.zeros(0, "<u4")]).astype(np.int32))
        found = dict(self.db.execute(DECODE).fetchall())
        return [found.get(i, "").encode("latin-1") for i in range(len(documents))]


_codecs: dict[str, RelationalBpe] = {}


def _codec(ranks: str) -> RelationalBpe:
    if ranks not in _codecs:
        _codecs.clear()
        _codecs[ranks] = RelationalBpe(ranks)
    return _codecs[ranks]


def _bounded(texts: list[str], most: int) -> Iterator[slice]:
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= most or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, held = i + 1, 0


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Digest of each document's ids and of the bytes they decode to.

    Null texts count as empty: no ids, no bytes. Repeated rows are encoded as
    often as they occur; other columns are ignored.
    """
    workers_find_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts, rows = texts_of(batch.column(1)), []
            for part in _bounded(texts, _IDS_A_QUERY):
                with paused_collection():
                    coded = codec.encode(texts[part])
                for ids, decoded in zip(coded, codec.decode(coded), strict=True):
                    rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                                 hashlib.sha256(decoded).hexdigest()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents encoded and decoded again."""
    ranks = read_text(f"{tokenizer_folder(tokenizers)}/byte_bpe_50k.tiktoken")
    return encode_and_decode(corpus_table(spark, data_dir, "documents"), ranks)
