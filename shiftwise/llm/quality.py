"""Text quality by ordinal regression with shared weights.

Graded ratings have an order but no distances. The cumulative-link model gives
every text one score, a sum of hashed-feature weights, and places ordered
thresholds on it: P(grade <= j) = logistic(threshold_j - score). From it follow
the expected grade and the probability of reaching a given grade, by which
texts are selected.

The model is fitted on a bounded sample of rated texts. Scoring reads every
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh32_intdigest

from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import texts_of

HASH_BITS = 18
#: How the sample tables rate: 0 toxic, 1 poor, 2 good.
GRADES = 3


def _share(part: int, whole: int) -> int:
    """A share in eighths of the range's logarithm: 0 for none, 8 for all."""
    return 0 if not part else max(1, 8 + int(np.log2(part / whole)))


def features(text: str) -> set[str]:
    """Distinct words in lower case without outer punctuation, and the text's
    form: how many words repeat, hold signs, or shout."""
    words = text.split()
    distinct = set(words)
    n = len(words) or 1
    signs = sum(1 for w in words if not w[-1].isalnum() and w[-1] not in ".,")
    found = {w.strip(".,").lower() for w in distinct}
    found.update((
        f" repeats {_share(n - len(distinct), n)}", f" signs {_share(signs, n)}",
        f" shouts {_share(sum(map(str.isupper, words)), n)}", f" length {n.bit_length()}",
    ))
    return found


class _Slots(dict):
    def __missing__(self, feature: str) -> int:
        slot = xxh32_intdigest(feature) >> (32 - HASH_BITS)
        if len(feature) <= 64:
            if len(self) >= 500_000:
                self.clear()
            self[feature] = slot
        return slot


_slots = _Slots()


def hashed(text: str) -> np.ndarray:
    """Slots of the text's features."""
    found = features(text)
    return np.fromiter(map(_slots.__getitem__, found), np.int32, len(found))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j from 1, one column each."""
        return 1 - _logistic(self.thresholds - scores[:, None])


def fit(
    texts: list[np.ndarray], grades: np.ndarray, n_grades: int = GRADES, steps: int = 200,
    rate: float = 0.1, shrink: float = 2e-4, least_texts: int = 4,
) -> GradeModel:
    """Maximum likelihood by Adam on all of ``texts`` (slots of each) at once.
    Slots that fewer than ``least_texts`` texts have keep weight 0."""
    n = len(texts)
    if not n:
        return GradeModel(np.zeros(1 << HASH_BITS), np.linspace(-4, -3, n_grades - 1))
    of = np.repeat(np.arange(n), [len(t) for t in texts])
    slot = np.concatenate(texts)
    enough = np.bincount(slot, minlength=1 << HASH_BITS)[slot] >= least_texts
    of, slot = of[enough], slot[enough]
    own, slot = np.unique(slot, return_inverse=True)
    # The first threshold is free; the others add positive gaps, so they stay in order.
    values = np.r_[np.zeros(len(own)), -2.0, np.zeros(n_grades - 2)]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, free = values[: len(own)], values[len(own) :]
        thresholds = np.cumsum(np.r_[free[0], np.exp(free[1:])])
        scores = np.bincount(of, weights[slot], n)
        below = np.column_stack([np.zeros(n), _logistic(thresholds - scores[:, None]), np.ones(n)])
        upper, lower = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        by_score = 1 - upper - lower
        by_edge = np.zeros((n, n_grades + 1))
        by_edge[rows, grades + 1] = -upper * (1 - upper) / chance
        by_edge[rows, grades] = lower * (1 - lower) / chance
        by_threshold = by_edge[:, 1:-1].sum(0)
        from_here = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.r_[np.bincount(slot, by_score[of], len(own)) + shrink * n * weights, from_here[0], from_here[1:] * np.exp(free[1:])] / n
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(1 << HASH_BITS)
    weights[own] = values[: len(own)]
    return GradeModel(weights, np.cumsum(np.r_[values[len(own)], np.exp(values[len(own) + 1 :])]))


def train(docs: DataFrame, ratings: DataFrame, sample: int = 6000) -> GradeModel:
    """Fit on at most ``sample`` rated texts, chosen by a hash of their id.

    ``ratings`` holds doc_id and grade, from 0. Ratings without an id, grade or
    text row are left out. Without any, every text passes.
    """
    workers_find_package(docs.sparkSession)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed(t) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["grade", "slots"])

    chosen = ratings.select("doc_id", F.col("grade").cast("int")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("grade", "text").mapInArrow(
        slots, "grade int, slots array<int>").toPandas()
    return fit([np.asarray(s, np.int32) for s in rows["slots"]], rows["grade"].to_numpy(np.int64))


def judged(text: Column, model: GradeModel) -> Column:
    """Expected grade and the chance of the best grade, of a whole text."""

    @pandas_udf("expected_grade double, best_grade_chance double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([model.weights[hashed(t or "")].sum() for t in texts])
        reaches = model.reaches(scores)
        return pd.DataFrame({"expected_grade": reaches.sum(1), "best_grade_chance": reaches[:, -1]})

    return judge(text)


def table_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels table: toxic texts lowest, then poor ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def accepted(docs: DataFrame, model: GradeModel, least_chance: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, less the texts that reach the best grade
    with a chance below ``least_chance``. Null texts count as empty."""
    workers_find_package(docs.sparkSession)
    return docs.where(judged(F.col("text"), model)["best_grade_chance"] >= least_chance)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected grade, the chance that it is good, and
    whether that selects it."""
    docs = corpus_table(spark, data_dir, "documents")
    model = train(docs, table_ratings(corpus_table(spark, data_dir, "labels")))
    found = docs.select("doc_id", judged(F.col("text"), model).alias("judged"))
    return found.select("doc_id", "judged.*", (F.col("judged.best_grade_chance") >= 0.5).alias("selected"))
