"""A quality classifier made of few readable rules.

Shallow boosted trees are grown on labelled documents' statistics. Every path from a root to
a node becomes a rule, a conjunction of bounds on statistics. A logistic regression with an L1
penalty weighs the rules and drops most of them; the rest compile into one Spark column, so
scoring needs no model on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytescan import NOT_SPACE, byte_values, per_row, pieces, span_hashes, words

#: Labelled documents that the rules are fitted on at most; of more, a share is taken by a hash of
#: the id. It also bounds what is broadcast to pick their texts.
FIT_ROWS = 50_000
TREES = 8
DEPTH = 3
PENALTY = 0.0005
#: Documents scoring below it are rejected.
LEAST_SCORE = 0.3

STATISTICS = [
    "n_words", "mean_word", "long_words", "upper", "digits", "symbols", "symbol_ends", "lone_symbols", "repeated_next",
    "distinct_words", "top_word", "words_per_line", "repeated_lines", "end_marks", "capital_starts", "foreign",
]

_UPPER, _DIGIT, _SYMBOL, _END, _FOREIGN = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = _DIGIT[48:58] = _FOREIGN[128:] = True
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?"]] = True
_END[list(b".?!")] = True


def statistics(text: Column | str) -> Column:
    """Column of the :data:`STATISTICS` of a text, as a struct of doubles.

    Shares lie between 0 and 1. A null text counts as empty; a text without words has zeros.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_measure(piece) for piece in pieces(texts)] or [np.zeros((0, len(STATISTICS)))]
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], STATISTICS)

    return F.arrow_udf(run, ", ".join(f"{s} double" for s in STATISTICS)).asNondeterministic()(text)


def _measure(piece) -> np.ndarray:
    data, found = piece.data, words(piece, NOT_SPACE)
    starts, ends, first = found.starts, found.ends, found.first
    n_words, rows = np.diff(first), found.rows
    some = np.maximum(n_words, 1)
    size = np.maximum(np.diff(piece.offsets), 1)
    share = lambda kind: per_row(kind[data], piece.offsets) / size
    of_words = lambda marked: per_row(marked, first) / some
    lengths = ends - starts
    hashes = span_hashes(byte_values(data, lower=True), starts, ends)
    follows = np.zeros(len(starts), bool)
    follows[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    distinct, top = _variety(rows, hashes, piece.rows)
    line_kind = np.ones(256, bool)
    line_kind[10] = False
    lines = words(piece, line_kind)
    line_hashes = span_hashes(byte_values(data), lines.starts, lines.ends)
    n_lines = np.maximum(np.diff(lines.first), 1)
    columns = [
        n_words, per_row(lengths, first) / some, of_words(lengths > 20), share(_UPPER), share(_DIGIT), share(_SYMBOL),
        of_words(_SYMBOL[data[ends - 1]]), of_words((lengths == 1) & _SYMBOL[data[starts]]), of_words(follows),
        distinct / some, top / some, n_words / n_lines, 1 - _variety(lines.rows, line_hashes, piece.rows)[0] / n_lines,
        share(_END), of_words(_UPPER[data[starts]]), share(_FOREIGN),
    ]
    return np.stack(columns, axis=1).astype(np.float64) * (n_words > 0)[:, None]


def _variety(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, and how often its most frequent one occurs."""
    # Rows in the leading bits keep the values of a row together in one plain sort.
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    begin = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool))
    counts = np.diff(np.concatenate((begin, [len(keys)])))
    owner = (keys[begin] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, counts)
    return np.bincount(owner, minlength=n), top


class Rule(NamedTuple):
    """Bounds ``(statistic, above, limit)`` that must all hold."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, values: Column) -> Column:
        met = F.lit(True)
        for name, above, limit in self.bounds:
            met = met & ((values[name] > limit) if above else (values[name] <= limit))
        return met

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {limit:.4g}" for name, above, limit in self.bounds)


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, values: Column) -> Column:
        """Probability of label 1 from a :func:`statistics` struct."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(values), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """The conjunctions on all paths of the trees in Spark's text form of a tree model."""
    rules, path = set(), []
    for line in description.splitlines():
        if line.strip().startswith("Tree "):
            path = []
        elif step := re.match(r"\s*(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            kind, feature, sign, limit = step.groups()
            if kind == "Else":  # goes back to the "If" on the same statistic and limit
                while path.pop() != (feature, limit, "<="):
                    pass
            path.append((feature, limit, sign))
            rules.add(Rule(tuple((STATISTICS[int(f)], s == ">", float(x)) for f, x, s in path)))
    return sorted(rules)


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = TREES, depth: int = DEPTH,
              penalty: float = PENALTY) -> RuleEnsemble:
    """Learns from rows of a ``values`` struct (see :func:`statistics`) and a 0/1 ``label``.

    With one label only, or no rows, the score is a constant: the share of label 1 (0.5 without rows).
    """
    from pyspark.ml.classification import GBTClassifier, LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows = labelled.select("values", F.col(label).cast("double").alias("label")).where("label IN (0, 1)")
    rows = rows.withColumn("features", array_to_vector(F.array(*(F.col("values")[s] for s in STATISTICS)))).cache()
    found = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(found) < 2:
        share = (found.get(1.0, 0) + 0.5) / (sum(found.values()) + 1)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, subsamplingRate=0.7, seed=1).fit(rows)
    rules = tree_rules(grown.toDebugString)
    # Documents that meet the same rules are one weighted row: a few hundred stand for all.
    met = rows.groupBy("label", F.array(*(r.column(F.col("values")).cast("double") for r in rules)).alias("met")).count()
    met = met.select("label", "count", array_to_vector("met").alias("features")).coalesce(1)
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60, weightCol="count").fit(met)
    rows.unpersist()
    weights = weighed.coefficients.toArray().tolist()
    return RuleEnsemble(float(weighed.intercept), [(r, w) for r, w in zip(rules, weights, strict=True) if w])


def scored(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id",
           label_column: str = "quality", fit_if: Column | None = None, fit_rows: int = FIT_ROWS, **options) -> DataFrame:
    """``docs`` as a struct ``row`` with their ``values`` and ``score``, learnt from ``labels``.

    ``fit_if`` may name the labelled documents to learn from. Every whole text is measured once for
    the score, labelled ones once more to learn. Null and empty texts get a score too.
    """
    known = labels.where(F.col(label_column).isNotNull())
    if fit_if is not None:
        known = known.where(fit_if)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = known.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    share = fit_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * share))
    model = fit_rules(texts.join(F.broadcast(known), "id").select("label", statistics("text").alias("values")), **options)
    rows = docs.select(F.struct("*").alias("row")).withColumn("values", statistics(F.col("row").getField(text_column)))
    return rows.withColumn("score", model.score(F.col("values")))


def without_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE, **options) -> DataFrame:
    """``docs`` that score at least ``least_score``."""
    return scored(docs, labels, **options).where(F.col("score") >= least_score).select("row.*")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    rows = scored(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"), fit_if=~held_out)
    rows = rows.select("row.doc_id", "score")
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
