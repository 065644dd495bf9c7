"""Learning which staff records are the same person.

Reviewed pairs (latest decision 'same' or 'different') train a logistic
regression over pair features built from Spark expressions: exact and
normalised name agreement, edit distance and Soundex of names, agreement of
role, site, start date and rate (including tenfold slips). The model then
scores unreviewed same-name pairs.

Candidate pairs are formed by blocking on the normalised name: all pairs of
records that share it are scored, so their number grows with the square of a
name's records. A common name is cut into blocks that meet each other in
separate groups, so no task has to form all of its pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions import normalised_text
from shiftwise.operators.identity import latest_decisions
from shiftwise.sources import read_table

FEATURES = (
    "same_first", "same_last", "same_name_norm", "name_edit_distance", "same_soundex",
    "same_role", "same_site", "same_start_date", "rate_gap", "rate_tenfold", "both_rates",
)

#: About how many records of one name are in a block.
BLOCK_SIZE = 32


def _agree(a: Column, b: Column) -> Column:
    """1.0 when both present and equal, else 0.0."""
    return F.coalesce((a == b).cast("double"), F.lit(0.0))


def pair_features(pairs: DataFrame, staff: DataFrame) -> DataFrame:
    """Attach the feature columns to pairs (a, b) of staff ids.

    The staff table is shuffled to the pairs, never broadcast, since every
    broadcast would take it through Spark's driver.
    """
    cols = ["staff_id", "first_name", "last_name", "role", "site", "hourly_rate", "start_date"]
    left = staff.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    right = staff.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    j = pairs.join(left.hint("shuffle_hash"), F.col("a") == F.col("a_staff_id")).join(
        right.hint("shuffle_hash"), F.col("b") == F.col("b_staff_id"))

    def name(p: str) -> Column:
        return normalised_text(F.concat_ws(" ", F.col(f"{p}_first_name"), F.col(f"{p}_last_name")))

    ra, rb = F.col("a_hourly_rate"), F.col("b_hourly_rate")
    ratio = F.try_divide(F.greatest(ra, rb), F.least(ra, rb))
    return j.select(
        *pairs.columns,
        _agree(F.col("a_first_name"), F.col("b_first_name")).alias("same_first"),
        _agree(F.col("a_last_name"), F.col("b_last_name")).alias("same_last"),
        _agree(name("a"), name("b")).alias("same_name_norm"),
        F.coalesce(F.levenshtein(name("a"), name("b")).cast("double"), F.lit(10.0)).alias("name_edit_distance"),
        _agree(F.soundex(normalised_text(F.col("a_last_name"))),
               F.soundex(normalised_text(F.col("b_last_name")))).alias("same_soundex"),
        _agree(normalised_text(F.col("a_role")), normalised_text(F.col("b_role"))).alias("same_role"),
        _agree(normalised_text(F.col("a_site")), normalised_text(F.col("b_site"))).alias("same_site"),
        _agree(F.col("a_start_date"), F.col("b_start_date")).alias("same_start_date"),
        F.coalesce(F.abs(ra - rb), F.lit(0.0)).alias("rate_gap"),
        F.coalesce((F.abs(ratio - 10.0) < 0.01).cast("double"), F.lit(0.0)).alias("rate_tenfold"),
        (ra.isNotNull() & rb.isNotNull()).cast("double").alias("both_rates"),
    ).na.fill(0.0, list(FEATURES))


def labelled_pairs(staff: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed pairs with a firm latest decision: a, b, label (1 same, 0 different)."""
    ids = staff.select("staff_id")
    decided = latest_decisions(reviews, "staff_id", "candidate_id", "decision", ["reviewed_at", "review_id"])
    return (
        decided.where(F.col("decision").isin("same", "different"))
        .join(ids.withColumnRenamed("staff_id", "a"), "a", "left_semi")
        .join(ids.withColumnRenamed("staff_id", "b"), "b", "left_semi")
        .select("a", "b", (F.col("decision") == "same").cast("double").alias("label"))
    )


def candidate_pairs(staff: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Unordered pairs (a, b), a < b, of records with the same normalised name.

    The records of a name are dealt into blocks by a hash of their id, and each
    block meets itself and every later block, so each pair is formed once, in
    groups of bounded size.
    """
    key = normalised_text(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    named = staff.dropna(subset=["staff_id", "first_name", "last_name"]).select("staff_id", key.alias("_name"))
    sizes = named.groupBy("_name").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block_size)
    dealt = named.join(sizes, "_name").select("_name", "staff_id", blocks.alias("_blocks"), F.pmod(F.xxhash64("staff_id"), blocks).alias("_own"))
    earlier = dealt.select(
        "_name", F.col("staff_id").alias("a"), F.col("_own").alias("_from"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_to"))
    later = dealt.select(
        "_name", F.col("staff_id").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "_own")).alias("_from"), F.col("_own").alias("_to"))
    return (
        earlier.join(later, ["_name", "_from", "_to"])
        .where((F.col("_from") < F.col("_to")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def train(features: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, lr]).fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        F.col("a").alias("staff_id"),
        F.col("b").alias("candidate_id"),
        vector_to_array("probability")[1].alias("same_probability"),
        (F.col("prediction") == 1.0).alias("predicted_same"),
    )


def duplicate_pair_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed pairs; score unreviewed same-name pairs."""
    staff = read_table(spark, data_dir, "staff")
    reviews = read_table(spark, data_dir, "identity_reviews")
    labelled = labelled_pairs(staff, reviews)
    reviewed = latest_decisions(reviews, "staff_id", "candidate_id", "decision", ["reviewed_at", "review_id"])
    unreviewed = candidate_pairs(staff).join(reviewed.select("a", "b"), ["a", "b"], "left_anti")
    same, different = labelled.agg(
        F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)
    ).first()
    if not same or not different:
        # Nothing to learn a boundary from: candidates are listed unscored.
        return unreviewed.select(
            F.col("a").alias("staff_id"), F.col("b").alias("candidate_id"),
            F.lit(None).cast("double").alias("same_probability"),
            F.lit(None).cast("boolean").alias("predicted_same"),
        )
    model = train(pair_features(labelled, staff))
    return score(model, pair_features(unreviewed, staff))
