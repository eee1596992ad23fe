"""Score text quality with a sparse ensemble of readable rules.

Trees grown on text statistics give conjunctive rules ("few distinct words and
many symbols"); a lasso logistic regression keeps the useful ones. The result is
one column expression, so scoring a corpus is a plain projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


class Rule(NamedTuple):
    """Holds where every (statistic, is at most, bound) condition does."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, of: Callable[[str], Column] = F.col) -> Column:
        tests = (of(name) <= bound if at_most else of(name) > bound for name, at_most, bound in self.conditions)
        return reduce(and_, tests).cast("double")


def text_statistics(text: str) -> dict[str, Column]:
    """Statistics of a whole text, all 0 for an empty or null one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    chars = F.greatest(F.length(whole), F.lit(1))
    words = F.split(whole, r"\s+")
    count = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)) / chars

    return {
        "log_chars": F.log1p(F.length(whole).cast("double")),
        "word_length": F.length(whole) / count,
        "distinct_words": F.when(F.length(whole) > 0, F.size(F.array_distinct(words)) / F.sqrt(count.cast("double")))
        .otherwise(0.0),
        "upper_case": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'()-]"),
        "sentence_marks": share(r"[.,]"),
        "digits": share(r"[0-9]"),
        "line_breaks": share(r"\n"),
    }


def _paths(node, names: Sequence[str], above: tuple = ()) -> list[Rule]:
    """A rule for every node below the root of a fitted tree."""
    found = [Rule(above)] if above else []
    if node.subtreeDepth():
        split = node.split()
        name, bound = names[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), names, (*above, (name, True, bound)))
        found += _paths(node.rightChild(), names, (*above, (name, False, bound)))
    return found


class RuleEnsemble(NamedTuple):
    """Rules with weights; ``score`` turns statistics into a probability."""

    intercept: float
    weighted: tuple[tuple[Rule, float], ...]

    def score(self, of: Callable[[str], Column] = F.col) -> Column:
        """The score from the statistics that ``of`` gives by name."""
        total = reduce(lambda a, b: a + b, (rule.column(of) * w for rule, w in self.weighted), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str, names: Sequence[str], trees: int = 12, depth: int = 3,
              lasso: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit rules on a table of statistics ``names`` and a 0/1 ``label``.

    Without both labels the ensemble is the constant share of label 1, or 0.5
    without any row.
    """
    # Few rows, read many times over: a handful of partitions serves that best.
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names).repartition(6).cache()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    ones, n = counts.get(1.0, 0), sum(counts.values())
    if not 0 < ones < n:
        return RuleEnsemble(0.0 if not n else 20.0 if ones else -20.0, ())
    weigh = F.when(F.col("label") == 1, n / (2 * ones)).otherwise(n / (2 * (n - ones)))
    data = VectorAssembler(inputCols=list(names), outputCol="statistics").transform(rows.withColumn("weight", weigh))
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="onethird", seed=seed,
    ).fit(data)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), names)))
    columns = {f"rule_{i}": rule.column() for i, rule in enumerate(rules)}
    held = VectorAssembler(inputCols=list(columns), outputCol="rules").transform(rows.select("label", *[
        c.alias(name) for name, c in columns.items()]))
    lasso_fit = LogisticRegression(
        featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False,
    ).fit(held)
    rows.unpersist()
    weights = [(rule, float(w)) for rule, w in zip(rules, lasso_fit.coefficients) if w]
    return RuleEnsemble(float(lasso_fit.intercept), tuple(weights))


def is_held_out(doc_id: str) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``held_out`` and ``score`` (0 to 1, higher is better) to ``docs``.

    Rules are learned from at most ``sample_rows`` labelled documents, spread by a
    hash of their ids, none of them held out. Only the text is scored. Columns
    named ``held_out`` or ``score`` are replaced.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~is_held_out(doc_id))
        .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )
    statistics = text_statistics(text)
    sample = (
        docs.select(F.col(doc_id).alias("id"), text).join(F.broadcast(chosen), "id")
        .select("label", *[c.alias(name) for name, c in statistics.items()])
    )
    ensemble = fit_rules(sample, "label", list(statistics))
    kept = [c for c in docs.columns if c not in ("held_out", "score")]
    told = F.struct(*[c.alias(name) for name, c in statistics.items()])
    # An array of one binds the statistics, or a filter on the score would repeat them for every rule.
    score = F.transform(F.array(told), lambda t: ensemble.score(lambda name: t[name]))[0]
    return docs.select(*kept, is_held_out(doc_id).alias("held_out"), score.alias("score"))
