"""A text quality score from a sparse set of rules over character and word statistics.

Trees grown on labelled documents propose rules: each path from a root is a
conjunction of limits on statistics. A logistic regression with a lasso penalty
keeps the few rules that matter, and they become one Spark column expression, so
scoring reads each text once and needs no model at run time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordweave.session import job_dir, materialize

TRAINING_DOCUMENTS = 12_000
TREES = 16
DEPTH = 3
PENALTY = 0.001
ACCEPTED = 0.7

Rule = tuple[tuple[int, bool, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule's parts are (statistic, whether it lies above the limit, limit)."""

    intercept: float
    weights: dict[Rule, float]


def _counts(text: Column) -> Column:
    """What is counted in a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    left = lambda dropped: F.length(F.regexp_replace(text, dropped, ""))
    words = F.transform(
        F.array(F.split(text, r"\s+")),
        lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("distinct")),
    )[0]
    return F.struct(
        F.length(text).alias("chars"),
        words.alias("words"),
        left(r"[^\p{Lu}]+").alias("capitals"),
        left(r"[\p{L}\p{N}\s.,;:'\"()-]+").alias("symbols"),
        F.size(F.split(text, "\n")).alias("lines"),
        F.size(F.split(text, r"(?<!\S)(\S++)\s(?=\1(?!\S))")).alias("repeats"),
    )


def _statistics(counts: Column) -> list[Column]:
    """The statistics that rules use, from a text's counts."""
    chars, words = F.greatest(counts["chars"], F.lit(1)), counts["words"]["all"]
    return [
        counts["capitals"] / chars,
        counts["symbols"] / chars,
        counts["chars"] / words,
        counts["lines"] / words,
        counts["words"]["distinct"] / words,
        (counts["repeats"] - 1) / words,
        F.log1p(words),
    ]


def statistics(text: Column) -> Column:
    """Statistics of a text as an array of doubles; the counting is done once."""
    return F.transform(F.array(_counts(text)), lambda counts: F.array(*_statistics(counts)))[0]


def holds(rule: Rule, stats: Column) -> Column:
    """1.0 where the statistics meet all parts of a rule, else 0.0."""
    met = F.lit(True)
    for number, above, limit in rule:
        met = met & (stats[number] > limit if above else stats[number] <= limit)
    return met.cast("double")


def tree_rules(printed: str) -> set[Rule]:
    """Every path from a root, as far as each node, in the printed form of Spark's trees."""
    rules, path = set(), []
    for line in printed.splitlines():
        part = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if part:
            depth = len(part[1])
            path = [x for x in path if x[0] < depth] + [(depth, (int(part[2]), part[3] == ">", float(part[4])))]
            rules.add(tuple(sorted({x[1] for x in path})))
    return rules


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> RuleModel:
    """Learn rules for ``quality`` (0 or 1) of ``labels`` from documents that are not held out.

    Learns from at most ``training_documents`` labelled documents, those with the
    least hashes of their ids. Labels other than 0 and 1 are passed over. If one of
    the two is missing, the model has no rules and scores by what there is; without
    any labelled document it scores 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(training_documents)
    chosen = materialize(chosen, job_dir(docs.sparkSession, "quality_labels"))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled"))
    rows = materialize(rows.select("label", statistics(F.col("text")).alias("stats")), job_dir(docs.sparkSession, "quality_statistics"))
    good, total = rows.agg(F.sum("label"), F.count("*")).first()
    if not total or good in (0, total):
        return RuleModel(0.0 if not total else 5.0 if good else -5.0, {})

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird")
    grown = forest.setFeaturesCol("features").fit(rows.select("label", array_to_vector("stats").alias("features")))
    rules = sorted(tree_rules(grown.toDebugString))
    if not rules:
        return RuleModel(0.0, {})
    met = rows.select("label", array_to_vector(F.array(*[holds(rule, F.col("stats")) for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(met)
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight}
    return RuleModel(float(lasso.intercept), weights)


def quality_score(text: Column, model: RuleModel) -> Column:
    """Score of a text from 0 to 1; higher means that label 1 is likelier. Never null."""

    def score(stats: Column) -> Column:
        total = F.lit(model.intercept)
        for rule, weight in model.weights.items():
            total = total + weight * holds(rule, stats)
        return 1 / (1 + F.exp(-total))

    return F.transform(F.array(statistics(text)), score)[0]


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document under rules learnt from ``labels``."""
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), fit_rules(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules learnt from ``labels`` accept."""
    return docs.where(quality_score(F.col("text"), fit_rules(docs, labels)) >= ACCEPTED)
