"""Segment mining: balance the training part, fit the tree, score, and export ranked SQL rules.

The tree is fitted with DataFrame aggregations (``segmint.operators.tree``); only the tree itself
(at most ``2 * max_leaves - 1`` nodes) lives on the driver. Leaf statistics, rules and segment
membership are Spark results; rule texts are built from the tree and joined to the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StringType, StructField, StructType

from segmint import spec
from segmint.operators.cumulative import ordered_prefix_sums
from segmint.operators.encode import category_vocabulary, collect_vocabulary, one_hot
from segmint.operators.joins import rows_in_leaves
from segmint.operators.rows import first_per_group
from segmint.operators.sampling import balance_classes
from segmint.operators.sorted_tree import sorted_tree_leaves
from segmint.operators.tree import TreeModel, decision_paths as tree_paths, fit_tree, score, usable_features
from segmint.plans.preprocess import Stages, split_dataset
from segmint.session import work_path
from segmint.sources import input_state

PROBABILITY_PLACES = 9


def model_features(df: DataFrame, excluded: Sequence[str] = spec.MODEL_EXCLUDED) -> list[str]:
    """Numeric columns usable as model features, in table order."""
    skip = set(excluded) | {"draw", "split"}
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def feature_matrix_of(df: DataFrame, label: str = "label") -> DataFrame:
    """All-numeric feature table: key and label beside the features, every feature as double."""
    feats = model_features(df)
    return df.select(spec.KEY, F.col(label).cast("int").alias(label), *[F.col(f).cast("double").alias(f) for f in feats])


# --------------------------------------------------------------------------------------------
# Exact best root split


def root_split(df: DataFrame, label: str = "label", excluded: Sequence[str] = spec.MODEL_EXCLUDED) -> DataFrame:
    """The single best Gini split of ``label`` over the numeric columns without null or NaN.

    Exact: rows and positives are counted per (feature, distinct value), running sums over the
    sorted values (computed in parallel over range partitions, so a feature with very many
    distinct values is not sorted in one task) give every midpoint threshold's gain, and one
    aggregation keeps the best (ties: earlier column, then lower threshold).
    """
    feats, _ = usable_features(df, model_features(df, excluded))
    schema = "feature string, threshold double, gain double, left_rows bigint, left_positives bigint, right_rows bigint, right_positives bigint"
    if not feats:
        return df.sparkSession.createDataFrame([], schema)
    cells = df.select(
        F.col(label).cast("long").alias("y"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(feats)])),
    )
    per_value = cells.groupBy("f", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p"))
    sums = ordered_prefix_sums(per_value, "f", "v", ["n", "p"])
    s = sums.select(
        "f",
        "v",
        F.col("n_upto").alias("nl"),
        F.col("p_upto").alias("pl"),
        F.col("n_total").alias("N"),
        F.col("p_total").alias("P"),
        F.col("next_v").alias("v_next"),
    ).where(F.col("v_next").isNotNull())

    def g(n, p):
        q = F.try_divide(p.cast("double"), n.cast("double"))
        return F.lit(1.0) - q * q - (F.lit(1.0) - q) * (F.lit(1.0) - q)

    nl, pl, N, P = F.col("nl"), F.col("pl"), F.col("N"), F.col("P")
    gain = g(N, P) - (nl / N) * g(nl, pl) - ((N - nl) / N) * g(N - nl, P - pl)
    s = s.withColumn("gain", gain).withColumn("threshold", (F.col("v") + F.col("v_next")) / 2.0)
    best = s.agg(
        F.max_by(
            F.struct("f", "threshold", "gain", "nl", "pl", "N", "P"),
            F.struct(F.round("gain", 12), -F.col("f"), -F.col("threshold")),
        ).alias("b")
    ).where(F.col("b").isNotNull())
    names = F.element_at(F.array(*[F.lit(c) for c in feats]), F.col("b.f") + 1)
    return best.select(
        names.alias("feature"),
        F.col("b.threshold").alias("threshold"),
        F.col("b.gain").alias("gain"),
        F.col("b.nl").alias("left_rows"),
        F.col("b.pl").cast("long").alias("left_positives"),
        (F.col("b.N") - F.col("b.nl")).alias("right_rows"),
        (F.col("b.P") - F.col("b.pl")).cast("long").alias("right_positives"),
    )


# --------------------------------------------------------------------------------------------
# Leaves, rules and scoring


def leaf_statistics_of(scored: DataFrame) -> DataFrame:
    """``mean_prob`` and ``counts`` per leaf over rows predicted 1, ranked by probability then count.

    The mean is rounded to nine places so that averaging copies of 0.6 cannot fall below a 0.60 cut.
    """
    stats = (
        scored.where(F.col("predict") == 1)
        .groupBy("leaf_node")
        .agg(F.round(F.avg("prob_1"), PROBABILITY_PLACES).alias("mean_prob"), F.count(F.lit(1)).alias("counts"))
    )
    # At most one row per leaf, so the ranking window sees a bounded number of rows.
    order = Window.orderBy(F.desc("mean_prob"), F.desc("counts"), F.asc("leaf_node"))
    return stats.withColumn("rank", F.row_number().over(order).cast("int"))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rule_rows(tree: TreeModel) -> list[tuple]:
    """Per leaf: the root-to-leaf path as an SQL predicate. ``sql`` has bare names and thresholds
    with four decimals; ``predicate`` quotes names and keeps full precision, so it selects exactly
    the rows of the leaf. The side that takes missing values says so. Repeated features are not
    merged. An empty path is ``TRUE``."""
    out = []
    for leaf in tree.leaves():
        terms, exact = [], []
        for node, went_left in tree.path(leaf):
            name = tree.features[tree.feature[node]]
            t, quoted = tree.threshold[node], _quote(name)
            op = "<=" if went_left else ">"
            short, full = f"{name} {op} {t:.4f}", f"{quoted} {op} CAST('{t!r}' AS DOUBLE)"
            if math.isinf(t) and t > 0:
                short = f"{name} IS NOT NULL" if went_left else f"{name} IS NULL"
            elif went_left == tree.missing_left[node]:
                short = f"({short} OR {name} IS NULL)"
            # NaN compares as greater than every number.
            if went_left == tree.missing_left[node]:
                full = f"({full} OR {quoted} IS NULL OR isnan({quoted}))"
            elif not went_left:
                full = f"({full} AND NOT isnan({quoted}))"
            terms.append(short)
            exact.append(full)
        out.append((leaf, " AND ".join(terms) or "TRUE", " AND ".join(exact) or "TRUE"))
    return out


RULE_SCHEMA = StructType(
    [
        StructField("leaf_node", IntegerType(), False),
        StructField("sql", StringType(), False),
        StructField("predicate", StringType(), False),
    ]
)


def confident_leaves(stats: DataFrame, min_prob: float = spec.MIN_RULE_PROBABILITY) -> DataFrame:
    """Leaves whose (rounded) mean probability is at least ``min_prob``."""
    return stats.where(F.col("mean_prob") >= min_prob)


def segment_rules_of(
    spark: SparkSession,
    tree: TreeModel,
    stats: DataFrame,
    min_prob: float = spec.MIN_RULE_PROBABILITY,
    scored: DataFrame | None = None,
) -> DataFrame:
    """Rules of the leaves with ``mean_prob >= min_prob``, with their statistics, best first.
    With ``scored`` rows, each rule also names an example subscriber: the smallest key among the
    rows of its leaf predicted positive."""
    rules = spark.createDataFrame(rule_rows(tree), RULE_SCHEMA)
    confident = confident_leaves(stats, min_prob)
    # The rule table has one row per leaf: at most ``max_leaves`` rows.
    joined = confident.join(F.broadcast(rules), "leaf_node", "left")
    cols = [F.lit(1).alias("predict"), "leaf_node", "sql", "predicate", "mean_prob", "counts", "rank"]
    if scored is not None:
        members = rows_in_leaves(scored.where(F.col("predict") == 1), confident)
        examples = first_per_group(members.select("leaf_node", spec.KEY), "leaf_node", [spec.KEY])
        joined = joined.join(examples.withColumnRenamed(spec.KEY, "example_id"), "leaf_node", "left")
        cols.append("example_id")
    return joined.select(*cols).orderBy("rank")


def rule_membership(df: DataFrame, rules: Sequence[dict], key: str = spec.KEY, keep: Sequence[str] = ()) -> DataFrame:
    """Rows selected by each rule: one ``CASE`` over the rules' predicates (leaves are disjoint, so
    at most one rule selects a row), evaluated in a single pass. ``keep`` columns ride along."""
    if not rules:
        extra = "".join(f", {c} {df.schema[c].dataType.simpleString()}" for c in keep)
        return df.sparkSession.createDataFrame([], f"rank int, leaf_node int, {key} bigint, mean_prob double{extra}")
    case = None
    for r in rules:
        cond = F.expr(r["predicate"])
        value = F.lit(r["rank"])
        case = F.when(cond, value) if case is None else case.when(cond, value)
    tagged = df.select(key, *keep, case.alias("rank")).where(F.col("rank").isNotNull())
    info = df.sparkSession.createDataFrame(
        [(r["rank"], r["leaf_node"], float(r["mean_prob"])) for r in rules], "rank int, leaf_node int, mean_prob double"
    )
    # ``info`` has one row per rule: at most ``max_leaves`` rows.
    return tagged.join(F.broadcast(info), "rank").select("rank", "leaf_node", key, "mean_prob", *keep)


def rule_lift_of(rows: DataFrame, rules: Sequence[dict], label: str = "label") -> DataFrame:
    """Per rule, on labelled rows the rule was not fitted on: rows selected, positives among them,
    their positive rate, the overall rate and the lift (rate over overall rate)."""
    selected = rule_membership(rows, rules, keep=[label])
    per_rule = selected.groupBy("rank", "leaf_node", "mean_prob").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives")
    )
    overall = rows.agg(F.try_divide(F.sum(F.col(label).cast("long")), F.count(F.lit(1))).alias("overall_rate"))
    return (
        per_rule.crossJoin(overall)
        .withColumn("rate", F.col("positives") / F.col("rows"))
        .withColumn("lift", F.try_divide(F.col("rate"), F.col("overall_rate")))
        .select("rank", "leaf_node", "mean_prob", "rows", "positives", "rate", "overall_rate", "lift")
        .orderBy("rank")
    )


# --------------------------------------------------------------------------------------------
# The mining run


@dataclass
class MiningResult:
    tree: TreeModel
    balanced: DataFrame
    scored: DataFrame
    leaf_stats: DataFrame
    rules: DataFrame


def mine(train_part: DataFrame, label: str = "label", seed: int = spec.SEED, min_prob: float = spec.MIN_RULE_PROBABILITY,
         max_leaves: int = spec.MAX_LEAVES, max_depth: int = spec.MAX_DEPTH) -> MiningResult:
    """Balance, fit, score the balanced rows, and rank the confident leaves as SQL rules."""
    spark = train_part.sparkSession
    balanced = balance_classes(train_part, label, seed).checkpoint(eager=True)
    tree = fit_tree(balanced, model_features(train_part), label, max_leaves, max_depth)
    scored = score(balanced, tree, keep=[spec.KEY, label, "draw"])
    stats = leaf_statistics_of(scored)
    rules = segment_rules_of(spark, tree, stats, min_prob, scored)
    return MiningResult(tree, balanced, scored, stats, rules)


class Mining:
    """The mining inputs of one data folder: encoded training rows, their split and the tree.

    The labelled features and the encoded, split table are checkpointed once (to the session's
    checkpoint folder), so the vocabulary scan, the balancing and every tree pass read stored rows
    instead of re-running the preprocessing plan, and a lost executor costs no recomputation
    from the raw exports.
    """

    _shared: dict[tuple, Mining] = {}

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str, label: str = "growth") -> Mining:
        """One mining state per session, state of the folder's tables, and label, so the queries that need
        the fitted tree (scoring, paths, statistics, rules, validation, membership, storage) fit it once."""
        key = (spark.sparkContext.applicationId, input_state(spark, data_dir), label)
        if key not in cls._shared:
            cls._shared[key] = cls(spark, data_dir, label)
        return cls._shared[key]

    def __init__(self, spark: SparkSession, data_dir: str, label: str = "growth"):
        self.spark = spark
        self.stages = Stages.for_folder(spark, data_dir)
        self.label = label
        self._features: DataFrame | None = None
        self._vocab: dict | None = None
        self._encoded: DataFrame | None = None
        self._result: MiningResult | None = None

    def features(self) -> DataFrame:
        if self._features is None:
            self._features = self.stages.training_features(self.label).checkpoint(eager=True)
        return self._features

    def vocabulary(self) -> dict:
        if self._vocab is None:
            self._vocab = collect_vocabulary(category_vocabulary(self.features(), spec.ENCODED_COLUMNS))
        return self._vocab

    def encoded(self) -> DataFrame:
        if self._encoded is None:
            # The segment text rides along for per-segment reports; text is never a model feature.
            enc = split_dataset(
                one_hot(self.features(), spec.ENCODED_COLUMNS, self.vocabulary(), keep_source=["mobile_segment_p"])
            )
            self._encoded = enc.checkpoint(eager=True)
        return self._encoded

    def parts(self) -> tuple[DataFrame, DataFrame]:
        enc = self.encoded()
        train = enc.where(F.col("split") == "train").drop("split")
        validation = enc.where(F.col("split") == "validation").drop("split")
        return train, validation

    def scoring(self, keep_source: Sequence[str] = ()) -> DataFrame:
        """Scoring features encoded with the training vocabulary, so rules and tree apply as fitted."""
        if not hasattr(self, "_scoring_features"):
            self._scoring_features = self.stages.scoring_features().checkpoint(eager=True)
        return one_hot(self._scoring_features, spec.ENCODED_COLUMNS, self.vocabulary(), keep_source)

    def result(self) -> MiningResult:
        if self._result is None:
            train, _ = self.parts()
            self._result = mine(train)
        return self._result


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training part as an all-numeric table, key and label beside the features."""
    train, _ = Mining.for_folder(spark, data_dir).parts()
    return feature_matrix_of(train)


def best_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best Gini split of the growth label over the numeric training features."""
    return root_split(Stages.for_folder(spark, data_dir).training_features())


def fit_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the leaf-capped tree on the balanced training part; returns its node table."""
    return Mining.for_folder(spark, data_dir).result().tree.node_table(spark)


def node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node of the fitted tree: children, feature, threshold, impurity and counts."""
    return Mining.for_folder(spark, data_dir).result().tree.node_table(spark)


def score_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the scoring features (encoded with the training vocabulary) with the fitted tree."""
    mining = Mining.for_folder(spark, data_dir)
    tree = mining.result().tree
    return score(mining.scoring(), tree, keep=[spec.KEY])


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes each balanced training row visits from root to leaf, in order."""
    result = Mining.for_folder(spark, data_dir).result()
    return tree_paths(result.balanced, result.tree, spec.KEY)


def leaf_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability and row count per leaf over training rows predicted positive, ranked."""
    return Mining.for_folder(spark, data_dir).result().leaf_stats


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL rules of the leaves with mean probability at least 0.60, with their statistics."""
    return Mining.for_folder(spark, data_dir).result().rules


def mine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, fit, score and export ranked SQL segment rules for the growth label."""
    return Mining.for_folder(spark, data_dir).result().rules


def low_growth_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked SQL segment rules for the low-growth label, mined as the growth rules are."""
    return Mining.for_folder(spark, data_dir, label="low_growth").result().rules


def validation_metrics_of(scored: DataFrame, label: str = "label") -> DataFrame:
    """Per true class: rows, rows predicted 1, correct predictions, unscored rows (a feature the
    tree tests was missing), recall, and the overall accuracy over scored rows."""
    per_class = scored.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predict") == 1).alias("predicted_positive"),
        F.count_if(F.col("predict") == F.col(label)).alias("correct"),
        F.count_if(F.col("predict").isNull()).alias("unscored"),
    )
    overall = scored.agg(
        F.try_divide(F.count_if(F.col("predict") == F.col(label)), F.count("predict")).alias("accuracy")
    )
    return per_class.crossJoin(overall).withColumn(
        "recall", F.try_divide(F.col("correct"), F.col("rows") - F.col("unscored"))
    ).select("label", "rows", "predicted_positive", "correct", "unscored", "recall", "accuracy")


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class counts of the fitted tree on the 70% validation part."""
    mining = Mining.for_folder(spark, data_dir)
    tree = mining.result().tree
    _, validation = mining.parts()
    return validation_metrics_of(score(validation, tree, keep=[spec.KEY, "label"]))


def segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers of the scoring features selected by each exported segment rule."""
    mining = Mining.for_folder(spark, data_dir)
    # One row per confident leaf (at most ``max_leaves``).
    rules = [r.asDict() for r in mining.result().rules.collect()]
    return rule_membership(mining.scoring(), rules)


def save_model(tree: TreeModel, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
    """Store the tree as a Parquet node table."""
    tree.node_table(spark).coalesce(1).write.mode(mode).parquet(path)


def load_model(spark: SparkSession, path: str) -> TreeModel:
    return TreeModel.from_node_table(spark.read.parquet(path))


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted tree as a table, load it back and score the validation part with the
    loaded copy; returns the loaded node table with how many validation rows reach each node as
    a leaf (the same as with the fitted tree)."""
    mining = Mining.for_folder(spark, data_dir)
    tree = mining.result().tree
    path = work_path(spark, "model")
    save_model(tree, spark, path)
    loaded = load_model(spark, path)
    _, validation = mining.parts()
    reached = score(validation, loaded, keep=[spec.KEY]).groupBy(F.col("leaf_node").alias("node_id")).agg(
        F.count(F.lit(1)).alias("validation_rows")
    )
    nodes = spark.read.parquet(path)
    return nodes.join(reached, "node_id", "left").orderBy("node_id")




def balance_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive training row once and as many negatives drawn with replacement: key, label, draw."""
    feats = Stages.for_folder(spark, data_dir).training_features().checkpoint(eager=True)
    return balance_classes(feats).select(spec.KEY, "label", "draw")


def compare_leaves(rows: DataFrame, fitted: Column, check: Column, label: str = "label") -> DataFrame:
    """Per leaf of either of two trees: the rows and positives that each puts there, the rows that both do, and
    whether the trees agree."""
    # At most one row for each pair of leaves.
    pairs = rows.select(fitted.alias("fitted"), check.alias("check"), F.col(label).alias("y")).groupBy("fitted", "check").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("y").cast("long")).alias("p")
    )
    sides = pairs.selectExpr("""inline(array(
        struct(fitted AS leaf_node, n AS fr, p AS fp, 0L AS cr, 0L AS cp, IF(fitted = check, n, 0L) AS shared),
        struct(check AS leaf_node, 0L AS fr, 0L AS fp, n AS cr, p AS cp, 0L AS shared)))""")
    names = {"fr": "fitted_rows", "fp": "fitted_positives", "cr": "check_rows", "cp": "check_positives", "shared": "shared_rows"}
    counted = sides.groupBy("leaf_node").agg(*[F.sum(c).alias(name) for c, name in names.items()])
    return counted.withColumn("agree", F.expr("fitted_rows = check_rows AND fitted_rows = shared_rows"))


def tree_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fitted tree leaf by leaf with a tree that is grown from sorted values on the same balanced rows."""
    result = Mining.for_folder(spark, data_dir).result()
    check = sorted_tree_leaves(result.balanced, model_features(result.balanced), "label", spec.MAX_LEAVES, spec.MAX_DEPTH)
    return compare_leaves(result.balanced, result.tree.leaf_expr(), check)


def rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rate of the held-out validation rows each exported segment rule selects, against
    the overall validation growth rate."""
    mining = Mining.for_folder(spark, data_dir)
    # One row per confident leaf (at most ``max_leaves``).
    rules = [r.asDict() for r in mining.result().rules.collect()]
    _, validation = mining.parts()
    return rule_lift_of(validation, rules)


def predicted_growth_of(scored: DataFrame, segment: str = "segment") -> DataFrame:
    """Per segment of scored rows: rows, rows the tree predicts to grow, their share, the mean
    growth probability, and rows left unscored (a feature the tree tests was missing)."""
    return scored.groupBy(segment).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predict") == 1).alias("predicted_growers"),
        F.try_divide(F.count_if(F.col("predict") == 1), F.count("predict")).alias("predicted_rate"),
        F.avg("prob_1").alias("mean_prob"),
        F.count_if(F.col("predict").isNull()).alias("unscored"),
    )


def predicted_growth_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast for the present period: score months 4-6 of every subscriber with the tree fitted
    on months 1-3 and report the predicted share of revenue growers per segment."""
    mining = Mining.for_folder(spark, data_dir)
    tree = mining.result().tree
    scoring = mining.scoring(keep_source=["mobile_segment_p"])
    scored = score(scoring, tree, keep=[spec.KEY, F.col("mobile_segment_p").alias("segment")])
    return predicted_growth_of(scored)


def validation_by_segment_of(scored: DataFrame, label: str = "label", segment: str = "segment") -> DataFrame:
    """Per segment of scored held-out rows: rows, actual and predicted growers, correct
    predictions, accuracy over scored rows, and the actual and predicted growth rates."""
    predicted = F.col("predict")
    return scored.groupBy(segment).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label).cast("long")).alias("growers"),
        F.count_if(predicted == 1).alias("predicted_growers"),
        F.count_if(predicted == F.col(label)).alias("correct"),
        F.try_divide(F.count_if(predicted == F.col(label)), F.count(predicted)).alias("accuracy"),
        F.try_divide(F.sum(F.col(label).cast("long")), F.count(F.lit(1))).alias("growth_rate"),
        F.try_divide(F.count_if(predicted == 1), F.count(predicted)).alias("predicted_rate"),
    )


def validation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and growth rates of the tree on the held-out validation part, per segment."""
    mining = Mining.for_folder(spark, data_dir)
    tree = mining.result().tree
    _, validation = mining.parts()
    scored = score(validation, tree, keep=[spec.KEY, "label", F.col("mobile_segment_p").alias("segment")])
    return validation_by_segment_of(scored)
