"""Judging URLs by rules and, where none fits, by a tree of path templates.

Each host's paths form a tree. Segments that vary (those with digits, and rare
ones among many siblings) become wildcards, so a site's thousand article pages
are one template. A branch whose share of blocked examples does not differ
from its parent's beyond chance is merged with it. What remains is judged by
its share of blocked examples, smoothed towards the parent's.

Examples are pages labelled by their content, whether a rule fits them or not.
A rule speaks for the paths it names, so its verdicts on pages without a label
count for the page's own template alone, never for its host or other branches.

All steps are DataFrame operations. Only distinct templates are compared, and
they are aggregated before any shuffle, so a host with a third of all pages
weighs no more than its number of templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.exact_dedup import lower_ascii
from shiftwise.llm.tables import corpus_table, keep

#: (domain, start of the path, verdict)
RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
#: Words by which gambling, drug and adult offers name themselves.
_OFFERS = r"(?i)\b(?:casinos?|poker|jackpots?|bets|betting|viagra|cialis|pills|porn|xxx|escorts?)\b"
_LEVELS = 3
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest rule that fits the
    host or a parent domain and the start of the path; null if none does."""
    fitting = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    conditions = [
        ((F.col("host") == domain) | F.col("host").endswith("." + domain)) & F.col("path").startswith(start)
        for domain, start, _ in fitting
    ]

    def first(values: list[str]) -> Column:
        return F.coalesce(*[F.when(c, F.lit(v)) for c, v in zip(conditions, values)], F.lit(None).cast("string"))

    return pages.select("*", first([d + p for d, p, _ in fitting]).alias("rule"), first([v for *_, v in fitting]).alias("rule_verdict"))


def _segment(level: int) -> Column:
    """The path's segment at ``level``, a wildcard if it holds a digit; the
    last level stands for all that follows."""
    parts = F.split(F.col("path"), "/")
    own = F.coalesce(F.get(parts, F.lit(level)), F.lit(""))
    if level == _LEVELS:
        own = F.array_join(F.slice(parts, level + 1, 1 << 20), "/")
    return F.when(own.rlike("[0-9]"), "*").otherwise(own)


def template_verdicts(
    templates: DataFrame, strength: float = 10.0, deviations: float = 2.0, most_blocked: float = 0.8, rare: float = 0.01,
) -> DataFrame:
    """Judge templates (host, s1..s3, pages, examples, blocked, ruled,
    ruled_blocked), where the last two count rule verdicts on unlabelled pages.

    Adds ``share``: the smoothed share of blocked examples, and ``verdict``:
    block if it exceeds ``most_blocked``. A template without examples inherits
    its parent's share, a host without any the share of all hosts, and one half
    stands for that if there are no examples at all.
    """
    templates = keep(templates, "url_templates")
    examples, blocked = F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked")
    totals = templates.groupBy("host").agg(examples, blocked)
    overall = totals.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("examples")), F.lit(0.5)).alias("overall"))
    share = (F.col("blocked") + strength * F.col("overall")) / (F.col("examples") + strength)
    judged = templates.join(totals.crossJoin(F.broadcast(overall)).select("host", share.alias("share")), "host")
    above = F.col("share")
    chance = F.sqrt(F.greatest(above * (1 - above), F.lit(0.01)) / F.greatest("examples", F.lit(1)))
    differs = F.abs(F.try_divide("blocked", "examples") - above) > deviations * chance
    smoothed = (F.col("blocked") + strength * above) / (F.col("examples") + strength)
    parent = ["host"]
    for i in range(1, _LEVELS + 1):
        # Sums for each branch are joined back. What is kept is dealt anew, so no task has to hold a host.
        judged, level, own = keep(judged, "url_templates"), f"s{i}", f"t{i}"
        branches = judged.groupBy(*parent, level).agg(F.sum("pages").alias("pages"), examples, blocked, F.max("share").alias("share"))
        siblings = branches.groupBy(*parent).agg(F.sum("pages").alias("siblings"))
        few = F.col("pages") < rare * F.col("siblings")
        named = keep(branches.join(siblings, parent).withColumn(own, F.when(few, "*").otherwise(F.col(level))), "url_templates")
        shares = named.groupBy(*parent, own).agg(examples, blocked, F.max("share").alias("share")).select(
            *parent, own, F.when(differs, smoothed).otherwise(above).alias("share"))
        judged = judged.drop("share").join(named.select(*parent, level, own), [*parent, level]).join(shares, [*parent, own])
        parent = [*parent, own]
    judged = judged.withColumn("share", (F.col("ruled_blocked") + strength * F.col("share")) / (F.col("ruled") + strength))
    return judged.withColumn("verdict", F.when(F.col("share") > most_blocked, "block").otherwise("allow"))


def names_offers(html: Column) -> Column:
    """Whether the text between the tags names an unwanted offer; null for null."""
    return F.regexp_replace(html, "<[^>]*>", " ").rlike(_OFFERS)


def judge_urls(pages: DataFrame, rules=RULES, unwanted: Column | None = None) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages`` (page_id, url).

    Templates learn from ``unwanted``, a condition on the columns of ``pages``
    that is null where nothing is known of a page's content. A null url, or one without ``://``, has an empty host and path. Repeated
    rows are judged each; other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    pages = with_rule(pages.select(
        "page_id", (F.lit(None).cast("boolean") if unwanted is None else unwanted).alias("unwanted"),
        lower_ascii(F.regexp_extract(url, _URL, 1)).alias("host"), F.regexp_extract(url, _URL, 2).alias("path")), rules)
    levels = [f"s{i}" for i in range(1, _LEVELS + 1)]
    pages = pages.withColumns({level: _segment(i) for i, level in enumerate(levels, 1)})
    unlabelled = F.col("unwanted").isNull()
    templates = pages.groupBy("host", *levels).agg(
        F.count("*").alias("pages"), F.count("unwanted").alias("examples"), F.count_if("unwanted").alias("blocked"),
        F.count_if(unlabelled & F.col("rule_verdict").isNotNull()).alias("ruled"),
        F.count_if(unlabelled & (F.col("rule_verdict") == "block")).alias("ruled_blocked"))
    verdicts = template_verdicts(templates).select("host", *levels, "verdict")
    return pages.join(verdicts, ["host", *levels]).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "verdict").alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, with examples from the pages' text."""
    return judge_urls(corpus_table(spark, data_dir, "pages"), unwanted=names_offers(F.col("html")))
