"""An interpretable rule-ensemble quality classifier (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. The path to each node is a rule: a
conjunction of thresholds. Lasso logistic regression selects and weights a few rules, which are
compiled into one Spark column expression, so scoring runs entirely in the JVM.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.words import WORD_PATTERN
from lakemetrics.sources.scratch import materialize, new_scratch_folder

THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 50_000

STATISTICS = (
    "n_words",
    "characters_per_word",
    "words_per_line",
    "distinct_word_share",
    "distinct_line_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
)


class Condition(NamedTuple):
    """A split predicate: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        """Return the condition as a boolean column expression."""
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality from the ``compute_text_statistics`` columns."""
        terms = (
            _rule_indicator(rule) * weight for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Format the rules as strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for each row, computed on the full text.

    The statistics are language-independent, and all are 0 for null or empty text. Duplicate rows
    and rows with a null id are kept, and other columns are ignored.
    """
    text = F.col("text")
    # Strip lowercase letters and whitespace first, so character class counts scan a short string.
    stripped_text = F.regexp_replace(text, r"[a-z\s]+", "")
    tokenized = corpus.select_id_and_text(docs).select(
        "doc_id",
        F.length(text).alias("n_chars"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        stripped_text.alias("marks"),
    )

    def char_class_ratio(char_class: str) -> tuple[Column, Column]:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", "")), F.col(
            "n_chars"
        )

    n_words = F.size("words")
    n_lines = F.size("lines")
    ratios = {
        "n_words": (n_words, F.lit(1)),
        "characters_per_word": (F.col("n_chars"), n_words),
        "words_per_line": (n_words, n_lines),
        "distinct_word_share": (F.size(F.array_distinct("words")), n_words),
        "distinct_line_share": (F.size(F.array_distinct("lines")), n_lines),
        "capital_share": char_class_ratio(r"\p{Lu}"),
        "digit_share": char_class_ratio(r"\p{N}"),
        "stop_share": char_class_ratio(r".!?"),
        "symbol_share": char_class_ratio(r"\p{S}#%&*@_/\\"),
    }
    values = (
        F.coalesce(F.try_divide(*ratios[name]), F.lit(0.0)) for name in STATISTICS
    )
    return tokenized.select("doc_id", *values).toDF("doc_id", *STATISTICS)


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    n_trees: int = 20,
    max_conditions: int = 4,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit the model on a random sample of at most ``max_documents`` (doc_id, quality) labels.

    Null labels and labels without statistics are ignored, and rows are deduplicated by id. If
    either class is missing, the model has no rules and predicts the smoothed fraction of positive
    examples, which is 0.5 for an empty training set.
    """
    sample = corpus.sample_training_labels(labels, "quality", max_documents)
    features = corpus.deduplicate_by_id(
        statistics.select("doc_id", *STATISTICS), prefer="n_words"
    )
    # The sample is small. One sorted file makes the forest independent of the input partitioning.
    examples = materialize(
        features.join(F.broadcast(sample), "doc_id")
        .orderBy("doc_id")
        .limit(max_documents)
    )
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    has_both_classes = 0 < n_positive < n_examples
    rules = (
        _extract_tree_rules(examples, n_trees, max_conditions, seed)
        if has_both_classes
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((n_positive + 1) / (n_examples - n_positive + 1)), {}
        )

    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60)
    # Materialize the features to avoid shipping the generated code for all rules on each iteration.
    model = lasso.fit(
        materialize(_with_features(examples, [_rule_indicator(rule) for rule in rules]))
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with one third of the documents held out from training."""
    statistics = materialize(
        compute_text_statistics(corpus.read_table(spark, data_dir, "documents"))
    )
    labels = corpus.read_table(spark, data_dir, "labels")
    held_out = corpus.in_fold(3, 1)
    model = fit_rule_ensemble(statistics, labels.filter(~held_out))
    scored = statistics.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _rule_indicator(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule)).cast("double")


def _with_features(examples: DataFrame, features: list[Column]) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )


def _extract_tree_rules(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and read its distinct decision paths from the saved model's nodes."""
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    spark = examples.sparkSession
    path = new_scratch_folder(spark, "forest")
    forest.fit(_with_features(examples, [F.col(name) for name in STATISTICS])).save(
        path
    )
    node_rows = spark.read.parquet(f"{path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    return sorted(
        {
            rule
            for tree_id in range(n_trees)
            for rule in _iter_paths(nodes, tree_id, 0, ())
        }
    )


def _iter_paths(
    nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int, path: Rule
) -> Iterator[Rule]:
    """Yield the rule for each descendant of a node. Later bounds replace earlier, looser ones."""
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return
    statistic = STATISTICS[node.split.featureIndex]
    (threshold,) = node.split.leftCategoriesOrThreshold
    for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
        other_conditions = (
            c for c in path if (c.statistic, c.above) != (statistic, above)
        )
        rule = tuple(
            sorted((*other_conditions, Condition(statistic, above, threshold)))
        )
        yield rule
        yield from _iter_paths(nodes, tree_id, child_id, rule)
