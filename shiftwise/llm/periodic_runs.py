"""Passages that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words that recurs with some smallest period, at least
four times over, and that cannot be made longer. Runs are found through the
dictionary of basic factors: for each power of two, the places where a stretch
of that length occurs are linked to the next occurrence. Where three follow
each other evenly, at most twice the stretch's length apart, that distance is
proposed as a period. Each proposal is extended both ways, comparing long
stretches first, and equal finds are one run.

Why none is missed: take the smallest power of two not below the period. A run
of four periods holds that stretch at least three times in a row, and between
two of them it cannot occur, or the period would not be the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.tables import workers_find_package
from shiftwise.llm.tokenizing import texts_of
from shiftwise.llm.word_factors import Factors, basic_factors, in_groups, word_numbers

#: A run holds its period at least so often and has at least so many words.
LEAST_TIMES, LEAST_WORDS = 4, 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _proposals(factors: Factors) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of three occurrences that follow each other evenly;
    of neighbouring places with one period only the first."""
    apart = np.where(factors.again[1:], np.diff(factors.places), 0)
    even = np.flatnonzero((apart[:-1] > 0) & (apart[:-1] == apart[1:]) & (apart[:-1] <= 2 * factors.width))
    period = np.zeros(len(factors.places) + 1, np.int64)
    period[factors.places[even]] = apart[even]
    place = np.flatnonzero(period[:-1] * (period[:-1] != np.roll(period, 1)[:-1]))
    return place, period[place]


def _equal_words(levels: list[Factors], place: np.ndarray, period: np.ndarray, onwards: bool) -> np.ndarray:
    """How many words from ``place`` on (or before it) equal those a period later."""
    found = np.zeros(len(place), np.int64)
    for factors in reversed(levels):
        names, width = factors.names, factors.width
        moving = np.arange(len(place))
        while len(moving):
            at = place[moving] + found[moving] if onwards else place[moving] - found[moving] - width
            later = at + period[moving]
            inside = (at >= 0) & (later < len(names))
            moving, at, later = moving[inside], at[inside], later[inside]
            moving = moving[names[at] == names[later]]
            found[moving] += width
    return found


def find_runs(numbers: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, length and period of every run, a row each, by start and period.

    ``numbers`` are the words of one or more texts (see ``word_numbers``), of
    which the longest has ``longest`` words.
    """
    longest = len(numbers) if longest is None else longest
    levels, places, periods = [], [], []
    for factors in basic_factors(numbers):
        levels.append(factors)
        place, period = _proposals(factors)
        places.append(place)
        periods.append(period)
        if factors.width * LEAST_TIMES >= longest:
            break
    if not levels:
        return np.zeros((0, 3), np.int64)
    place, period = np.concatenate(places), np.concatenate(periods)
    before = _equal_words(levels, place, period, onwards=False)
    length = before + _equal_words(levels, place, period, onwards=True) + period
    runs = np.column_stack([place - before, period, length])
    runs = np.unique(runs[length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)], axis=0)
    return runs[:, [0, 2, 1]]


def kept_words(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay if each run keeps its first period alone."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the runs of its whole text and
    the text that is left when each run keeps its first period alone.

    ``runs`` holds structs of start (number of the first word, from 0), length
    and period, in words, by start and period; ``collapsed`` the kept words
    joined by one space. Null texts count as empty: no runs, and empty text.
    Repeated rows are answered each; other columns are ignored; an empty table
    gives no rows. Each text is worked on alone, so no group of texts can grow.
    """
    workers_find_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, counts, collapsed = [np.zeros((0, 3), np.int64)], [], []
            for group in in_groups(texts_of(batch.column(1))):
                lengths = np.array([len(words) for words in group])
                found, ends = find_runs(word_numbers(group), lengths.max()), np.cumsum(lengths)
                stays = kept_words(ends[-1], found)
                # A run starts inside its text, so empty texts own none.
                owner = np.searchsorted(ends, found[:, 0], "right")
                found[:, 0] -= (ends - lengths)[owner]
                runs.append(found)
                counts.append(np.bincount(owner, minlength=len(group)))
                for words, end in zip(group, ends, strict=True):
                    collapsed.append(b" ".join(compress(words, stays[end - len(words) : end].tolist())))
            flat = np.concatenate(runs)
            items = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], fields=list(_RUN))
            offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, items), pa.array(collapsed, pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Of each row of ``collapse_runs``: how many runs it has, its longest one
    (of equally long ones the first, then that of the smallest period; nulls
    without any), and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_l.col2")).alias("start"), F.col("_l.length").alias("length"),
        (-F.col("_l.col3")).alias("period"), F.expr("1000 * _l.length div -_l.col3").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
