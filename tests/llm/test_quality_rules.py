"""Statistics of odd texts, rules read from trees, and accuracy on held-out documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.llm import quality_rules
from tests.llm.corpus import ODD_TEXTS, documents


def test_held_out_documents_are_told_apart(spark, sf_dir):
    rows = quality_rules.quality_scores_job(spark, sf_dir)
    assert rows.count() == spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).count()
    found = rows.where("held_out").join(spark.read.parquet(os.path.join(sf_dir, "labels.parquet")), "doc_id").collect()
    assert len(found) > 50 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == r.quality for r in found) / len(found) >= 0.95


def test_statistics(spark):
    row = documents(spark, ["One one TWO\nOne one TWO\nabc! *** 12"]).select(quality_rules.statistics("text").alias("s")).first().s
    assert (row.n_words, row.distinct_words, row.repeated_next, row.lone_symbols, row.symbol_ends) == (9, 5 / 9, 2 / 9, 0, 2 / 9)
    assert (row.words_per_line, round(row.repeated_lines, 3), row.top_word, row.upper) == (3, 0.333, 4 / 9, 8 / 35)
    odd = documents(spark, ODD_TEXTS).select(quality_rules.statistics("text").alias("s")).select("s.*").collect()
    assert len(odd) == len(ODD_TEXTS) and all(v is not None and v >= 0 for r in odd for v in r)
    assert set(odd[0]) == set(odd[1]) == {0.0}


def test_paths_become_conjunctions():
    tree = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 3 <= 0.5)
      Predict: 1.0
     Else (feature 3 > 0.5)
      Predict: 0.0
    Else (feature 0 > 2.5)
     Predict: 0.0"""
    assert sorted(map(str, quality_rules.tree_rules(tree))) == [
        "n_words <= 2.5", "n_words <= 2.5 and upper <= 0.5", "n_words <= 2.5 and upper > 0.5", "n_words > 2.5"]


def test_without_labels_every_score_is_the_same(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("score", F.lit("clash")).withColumn("values", F.lit(1))
    labels = spark.createDataFrame([(1, None), (None, 1), (77, 0)], "doc_id long, quality int")
    assert {r.score for r in quality_rules.scored(docs, labels).select("score").collect()} == {0.5}
    kept = quality_rules.without_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)
    assert quality_rules.without_low_quality(documents(spark, []), labels).count() == 0
