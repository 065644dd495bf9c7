"""Quality rules as a ledger: measure once, decide as often as policies change.

Every text is measured once, and every rule is evaluated once on the
measurements; its outcome is one bit of a number. The ledger stores both. A
policy is a named, versioned choice of rules, so applying one, old or new, is a
single bitwise test, and no text is read again. What each rule of a policy is
worth is told by adding up equal bit patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.tables import corpus_table, workers_find_package
from shiftwise.llm.tokenizing import texts_of
from shiftwise.llm.word_factors import basic_factors, in_groups, word_numbers

#: What is measured of a text: words, their characters, symbols (any of #*$%&|<>),
#: lines with a word, those equal to an earlier line, words in stretches of 8 that
#: occur twice or more, words equal to the one before, words in capitals, words without
#: any letter, different words.
MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes", "n_capital_words", "n_letterless",
    "n_distinct_words",
)
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_WINDOW = 8

#: Name and failing condition of every rule. A rule's place is its bit, so new ones
#: go to the end and none is ever taken out or changed; policies choose among them.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("many_symbols", "100 * n_symbols > 10 * n_words"),
    ("shouting", "100 * n_capital_words > 30 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 15 * n_words"),
    ("few_letters", "100 * n_letterless > 30 * n_words"),
    ("poor_vocabulary", "n_words between 100 and 10000 and 100 * n_distinct_words < 10 * n_words"),
    ("stutter", "100 * n_echoes > 30 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of a policy: the text must pass each of these rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bits of its rules; a rule that does not exist is an error."""
        places = {name: i for i, (name, _) in enumerate(RULES)}
        return sum(1 << places[rule] for rule in set(self.rules))

    def fails(self) -> Column:
        """Whether a row of the ledger fails it."""
        return F.col("failed_rules").bitwiseAND(F.lit(self.mask)) != 0


BASE = Policy("base", 1, ("few_words", "repeated_passages"))
PROSE = Policy("prose", 1, tuple(name for name, _ in RULES))


def _line_counts(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(group: list[list[bytes]]) -> np.ndarray:
    """Per text, its words in stretches of 8 that it holds more than once."""
    lengths = [len(words) for words in group]
    inside = np.zeros(sum(lengths) + 1, np.int64)
    for factors in basic_factors(word_numbers(group)):
        if factors.width == _WINDOW:
            twice = factors.repeated()
            inside[twice] += 1
            np.add.at(inside, twice + _WINDOW, -1)
    ends = np.cumsum(lengths)
    covered = np.append(0, np.cumsum(np.cumsum(inside[:-1]) > 0))
    return covered[ends] - covered[ends - lengths]


def measure(texts: Sequence[str]) -> np.ndarray:
    """The measurements of each text, a column each."""
    found, at = np.zeros((len(MEASUREMENTS), len(texts)), np.int64), 0
    for group in in_groups(texts):
        part = slice(at, at + len(group))
        at += len(group)
        found[5, part] = _repeated_words(group)
        for i, (text, words) in enumerate(zip(texts[part], group, strict=True), part.start):
            written = [w.decode() for w in words]
            found[:5, i] = len(words), sum(map(len, written)), len(_SYMBOLS.findall(text)), *_line_counts(text)
            found[6:, i] = (sum(map(eq, words, words[1:])), sum(map(str.isupper, written)),
                            sum(w.lower() == w.upper() for w in written), len(set(words)))
    return found


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed_rules`` (a bit for each of
    ``RULES``) of every row of ``docs`` (doc_id, text).

    Null texts count as empty and so have too few words. Repeated rows are
    answered each; other columns are ignored; an empty table gives no rows.
    """
    workers_find_package(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, measure(texts_of(batch.column(1))))], names=["doc_id", *MEASUREMENTS])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, " + ", ".join(f"{m} long" for m in MEASUREMENTS))
    bits = " | ".join(f"if({fails}, {1 << i}L, 0L)" for i, (_, fails) in enumerate(RULES))
    return measured.withColumn("failed_rules", F.expr(bits))


def judge(entries: DataFrame, policy: Policy) -> DataFrame:
    """The ledger's rows with ``kept``: whether they pass the policy."""
    return entries.withColumn("kept", ~policy.fails())


def ablations(entries: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """What each rule does within each policy: how many texts fail it, and how
    many would be kept if it alone were left out.

    Texts are first counted by bit pattern, of which there are few however
    many texts there are. Of an empty ledger all counts are 0.
    """
    patterns = entries.groupBy("failed_rules").agg(F.count("*").alias("texts"))
    sums, rows = [], []
    for policy in policies:
        for i, (rule, _) in enumerate(RULES):
            if rule in policy.rules:
                alone = F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 1 << i
                fails = F.col("failed_rules").bitwiseAND(F.lit(1 << i)) != 0
                n = len(sums)
                sums += [F.sum(F.when(c, F.col("texts"))).alias(f"c{n + k}") for k, c in enumerate((fails, alone))]
                rows.append(F.struct(
                    F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), F.lit(rule).alias("rule"),
                    F.coalesce(f"c{n}", F.lit(0)).alias("failing"), F.coalesce(f"c{n + 1}", F.lit(0)).alias("failing_only_this")))
    return patterns.agg(*sums).select(F.inline(F.array(*rows)))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents, with the verdicts of the base and prose policies."""
    entries = ledger(corpus_table(spark, data_dir, "documents"))
    return judge(entries, PROSE).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", BASE.fails().alias("base_failed"), "kept", "failed_rules")
