"""Entity resolution on confirmed "same record" pairs: connected components.

Records linked by a chain of confirmations are one entity, represented by
its lowest id. Components are found by alternating two steps that re-hang
edges on ever lower ids, each a join with a partially aggregated ``min`` per
vertex, so hubs and long chains spread over tasks and no component is gathered
in one place. Each round cuts lineage with a reliable ``checkpoint()`` to the
session's checkpoint directory, so a lost executor recomputes at most one
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.runtime import checkpoint_root


def latest_decisions(
    reviews: DataFrame, a: str, b: str, decision: str, order: list[str]
) -> DataFrame:
    """One row per unordered pair {a, b}: the decision of its latest review
    (greatest values of ``order``)."""
    lo, hi = F.least(a, b), F.greatest(a, b)
    packed = F.struct(*[F.col(c) for c in order], F.col(decision).alias("_decision"))
    return (
        reviews.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(lo.alias("a"), hi.alias("b"))
        .agg(F.max(packed).alias("_latest"))
        .select("a", "b", F.col("_latest._decision").alias("decision"))
    )


def _hang(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) beside ``low``, the least of ``a`` and its partners."""
    least = edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) -> one row per vertex seen: vertex, component (min id).

    Large star: every vertex hangs its larger partners on its least partner.
    Small star: it hangs its smaller partners, and itself, there. Alternating
    both turns each component into a star around its lowest id, in a number
    of rounds that grows with the logarithm of the component's size; the loop
    ends when a round changes no edge.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        hung = _hang(large)
        edges = (
            hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(hung.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        )
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
