"""The duplicate-pair model beats the majority class on held-out reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftwise.plans import pair_model
from shiftwise.sources import SCHEMAS, read_table


def test_held_out_accuracy_beats_majority(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    staff = read_table(spark, data_dir, "staff")
    reviews = read_table(spark, data_dir, "identity_reviews")
    feats = pair_model.pair_features(pair_model.labelled_pairs(staff, reviews), staff)
    fold = F.abs(F.xxhash64("a", "b")) % 4
    model = pair_model.train(feats.where(fold != 0))
    held = model.transform(feats.where(fold == 0))
    acc, rate = held.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg("label")
    ).first()
    assert acc > max(rate, 1 - rate)


def test_every_pair_of_a_name_is_a_candidate(spark):
    # Made-up staff records: one name block of seven spellings and one lone record.
    rows = [(i, "Ann", "Lee", "Cleaner", "Harrowgate", 25.0, "2024-01-01") for i in range(1, 7)]
    rows.append((7, " ann", "LEE ", "Cleaner", "Harrowgate", 25.0, "2024-01-01"))
    rows.append((8, "Bo", None, None, None, None, None))
    staff = spark.createDataFrame(rows, SCHEMAS["staff"])
    pairs = sorted((r.a, r.b) for r in pair_model.candidate_pairs(staff).collect())
    assert pairs == [(a, b) for a in range(1, 8) for b in range(a + 1, 8)]


def test_every_pair_of_a_common_name_is_a_candidate(spark):
    # Made-up staff records of one name; every fifth shares a site.
    rows = [(i, "Ann", "Lee", None, f"Site {i % 5}", 25.0, None) for i in range(1, 101)]
    rows.append((None, "Ann", "Lee", None, "Site 1", 25.0, None))
    pairs = sorted((r.a, r.b) for r in pair_model.candidate_pairs(spark.createDataFrame(rows, SCHEMAS["staff"])).collect())
    assert pairs == [(a, b) for a in range(1, 101) for b in range(a + 1, 101)]


def test_scores_are_probabilities(spark, sf001):
    out = pair_model.duplicate_pair_model(spark, sf001)
    assert out.columns == ["staff_id", "candidate_id", "same_probability", "predicted_same"]
    assert out.where((F.col("same_probability") < 0) | (F.col("same_probability") > 1)).count() == 0


def test_staff_records_are_never_broadcast(spark):
    staff = spark.createDataFrame([(i, "Ann", "Lee", "Cleaner", "Quay", 25.0, "2024-01-01") for i in (1, 2)], SCHEMAS["staff"])
    found = pair_model.pair_features(spark.createDataFrame([(1, 2)], "a long, b long"), staff)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 1
