"""Run entry points: the staged preprocessing run, the training run, ingest and exports.

A run writes every dataset to ``<root>/<dataset>_<stamp>`` and each stage reads its inputs back
from storage, so stages are independent units: a failed stage can be rerun alone, lineage stays
short and a lost executor costs at most the work of its current stage. With ``resume`` a restart
skips stages whose output is complete (committed with Spark's ``_SUCCESS`` marker); without
``overwrite`` an existing path is an error.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions import category_label, seeded_fraction, trimmed
from segmint.operators.boosting import BoostedTrees, boosted_margins, fit_boosted_trees, log_losses
from segmint.operators.columns import period_sources
from segmint.operators.encode import category_vocabulary, one_hot
from segmint.operators.flags import filter_class
from segmint.operators.joins import consolidate, left_join_large
from segmint.operators.sampling import balance_classes
from segmint.operators.snapshot import latest_rows, split_exact_copies, upsert_latest
from segmint.operators.tree import TreeModel, fit_tree, score
from segmint.plans.mining import PROBABILITY_PLACES, leaf_statistics_of, load_model, mine, model_features, rule_rows, save_model
from segmint.plans.preprocess import (
    MASTER,
    TRAINING_ROWS_SQL,
    Stages,
    attach_profile,
    clean_subscriber_table,
    fill_tariff_gaps,
    join_tariff_roles,
    period_view,
    scoring_feature_table,
    split_dataset,
    training_feature_table,
    with_master,
)
from segmint.session import work_path
from segmint.sources import Tables, input_state, read_table
from segmint.sources.delimited import (
    dataset_path,
    is_complete,
    path_exists,
    publish,
    read_delimited,
    read_run_dataset,
    write_delimited,
    write_report,
    write_single_file,
)


def today_stamp() -> str:
    return _dt.date.today().strftime("%Y%m%d")


class StageFailed(RuntimeError):
    pass


@dataclass
class Run:
    """Writes the datasets of one run and remembers what each stage wrote.
    """

    spark: SparkSession
    root: str
    stamp: str
    overwrite: bool = False
    resume: bool = False
    fmt: str = "parquet"
    written: list[tuple[str, str]] = field(default_factory=list)

    def path(self, name: str) -> str:
        return dataset_path(self.root, name, self.stamp)

    def stage(self, name: str, build: Callable[[], DataFrame], report: bool = True) -> DataFrame:
        """Write ``build()`` to the dataset path (unless a complete copy exists and the run is
        resumed) and return the stored table."""
        path = self.path(name)
        if self.resume and is_complete(self.spark, path):
            pass
        elif path_exists(self.spark, path) and not (self.overwrite or self.resume):
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it or resume=True to continue a run")
        else:
            try:
                mode = "overwrite" if (self.overwrite or self.resume) else "errorifexists"
                build().write.mode(mode).format(self.fmt).save(path)
            except Exception as exc:
                raise StageFailed(f"stage {name} failed: {exc}") from exc
        if report:
            self.written.append((name, path))
        return self.load(name)

    def load(self, name: str) -> DataFrame:
        return read_run_dataset(self.spark, self.root, name, self.stamp, self.fmt)

    def report(self) -> DataFrame:
        rows = []
        for name, path in self.written:
            rows.append((name, self.spark.read.format(self.fmt).load(path).count()))
        return self.spark.createDataFrame(rows, "dataset string, rows bigint")


def write_split(run: Run, dataset: DataFrame, prefix: str, train_fraction: float, seed: int) -> list[DataFrame]:
    """Write the training and the validation part of a run's labelled dataset."""
    split = split_dataset(dataset, spec.KEY, train_fraction, seed)
    parts = {"training_part": "train", "validation_part": "validation"}
    return [run.stage(prefix + name, lambda: split.where(F.col("split") == part).drop("split"), report=False) for name, part in parts.items()]


PREPROCESS_DATASETS = (
    "clean_subscribers",
    "enrich_tariffs_raw",
    "enrich_tariffs",
    "history_master",
    "present_master",
    "scoring_columns",
    "training_columns",
    "scoring_dataset",
    "consolidated_scoring",
    "training_dataset",
)


def run_preprocessing(
    spark: SparkSession,
    data_dir: str,
    root: str,
    stamp: str,
    overwrite: bool = False,
    resume: bool = False,
    seed: int = spec.SEED,
    train_fraction: float = spec.TRAIN_FRACTION,
) -> DataFrame:
    """Run every preprocessing stage in dependency order; returns (dataset, rows) per dataset.

    Besides the listed datasets it writes the training and validation parts of the training
    dataset, its category vocabulary, a run record with the split seed, and publishes the consolidated table to a second
    destination (``<root>/published/consolidated_scoring_<stamp>``)."""
    t = Tables(spark, data_dir)
    run = Run(spark, root, stamp, overwrite, resume)
    clean = run.stage("clean_subscribers", lambda: clean_subscriber_table(t.subscriber_base, t.subscriber_ext))
    raw = run.stage("enrich_tariffs_raw", lambda: join_tariff_roles(clean, t.tariff))
    enriched = run.stage("enrich_tariffs", lambda: fill_tariff_gaps(raw))
    history = run.stage("history_master", lambda: attach_profile(enriched, t.profile_before))
    present = run.stage("present_master", lambda: attach_profile(enriched, t.profile_after))
    scoring_view = run.stage("scoring_columns", lambda: period_view(present, spec.PRESENT, with_outcome=False))
    training_view = run.stage("training_columns", lambda: period_view(history, spec.HISTORY, with_outcome=True))
    scoring = run.stage("scoring_dataset", lambda: one_hot(scoring_feature_table(scoring_view), spec.ENCODED_COLUMNS))
    consolidated_path = run.path("consolidated_scoring")
    second = dataset_path(os.path.join(root, "published"), "consolidated_scoring", stamp)
    if not (resume and is_complete(spark, consolidated_path) and is_complete(spark, second)):
        publish(
            consolidate(present, scoring, spec.KEY),
            [consolidated_path, second],
            run.fmt,
            overwrite=overwrite or resume,
        )
    run.written.append(("consolidated_scoring", consolidated_path))
    features = training_feature_table(training_view)
    vocabulary = run.stage("category_vocabulary", lambda: category_vocabulary(features, spec.ENCODED_COLUMNS), report=False)
    training = run.stage("training_dataset", lambda: one_hot(features, spec.ENCODED_COLUMNS, vocabulary))
    write_split(run, training, "", train_fraction, seed)
    run.stage(
        "run_record",
        lambda: spark.createDataFrame(
            [(stamp, seed, train_fraction, data_dir)], "stamp string, seed int, train_fraction double, source string"
        ),
        report=False,
    )
    return run.report()


def run_training(
    spark: SparkSession,
    root: str,
    stamp: str,
    label: str = "label",
    seed: int = spec.SEED,
    min_prob: float = spec.MIN_RULE_PROBABILITY,
    overwrite: bool = False,
) -> DataFrame:
    """Read one run's training part, balance it, fit the tree, and write the balanced set, the
    scored rows predicted 1, the leaf statistics, the node table, the segment rules and the
    model. Returns (output, path, rows)."""
    train = spark.read.parquet(dataset_path(root, "training_part", stamp))
    result = mine(train, label, seed, min_prob)
    outputs = {
        "balanced": os.path.join(root, f"train_balanced_{stamp}"),
        "fitted_prob": os.path.join(root, f"fitted_prob_{stamp}"),
        "leaf_statistics": os.path.join(root, f"leaf_statistics_{stamp}"),
        "node_table": os.path.join(root, f"node_table_{stamp}"),
        "segment_rules": os.path.join(root, f"segment_rules_{stamp}"),
        "model": os.path.join(root, f"model_{stamp}"),
    }
    write_delimited(result.balanced, outputs["balanced"], "|", overwrite)
    write_delimited(filter_class(result.scored, "predict", 1), outputs["fitted_prob"], ",", overwrite)
    write_report(leaf_statistics_of(result.scored), outputs["leaf_statistics"], ["rank"], ",", overwrite)
    write_report(result.tree.node_table(spark), outputs["node_table"], ["node_id"], ",", overwrite)
    write_report(result.rules, outputs["segment_rules"], ["rank"], ",", overwrite)
    save_model(result.tree, spark, outputs["model"], "overwrite" if overwrite else "errorifexists")
    # Types are known for the outputs that grow with the subscribers; finding them in the text would parse all of it.
    known = {"balanced": result.balanced.schema, "fitted_prob": result.scored.schema}
    rows = []
    for name, path in outputs.items():
        if name == "model":
            n = spark.read.parquet(path).count()
        else:
            n = read_delimited(spark, path, "|" if name == "balanced" else ",", known.get(name)).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def preprocess_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every preprocessing stage for one run stamp; one row per dataset written."""
    return run_preprocessing(spark, data_dir, work_path(spark, "preprocess"), today_stamp())


def train_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess into a fresh run folder, then read its training part, fit and write the reports."""
    root, stamp = work_path(spark, "train"), today_stamp()
    run_preprocessing(spark, data_dir, root, stamp)
    return run_training(spark, root, stamp)


# --------------------------------------------------------------------------------------------
# Jobs on a stored run

_STORED: dict[tuple, tuple[str, str]] = {}


def stored_run(spark: SparkSession, data_dir: str, trained: bool = False) -> tuple[str, str]:
    """Root and stamp of a stored run over the folder's present tables, with the model if ``trained``. Jobs of
    one session share it; they add datasets to it and leave the others as they are."""
    key = (spark.sparkContext.applicationId, input_state(spark, data_dir))
    if key not in _STORED:
        root, stamp = work_path(spark, "run"), today_stamp()
        run_preprocessing(spark, data_dir, root, stamp)
        _STORED[key] = root, stamp
    root, stamp = _STORED[key]
    if trained and not is_complete(spark, dataset_path(root, "model", stamp)):
        run_training(spark, root, stamp, overwrite=True)
    return root, stamp


def latest_scoring_features(present_master: DataFrame, vocabulary: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per subscriber of a stored scoring master: months 4-6 of the latest delivered row on the feature
    schema, encoded with the training ``vocabulary``, with ``keep`` columns in a struct named ``MASTER``. Of rows that a repeated
    extension, catalogue or profile row made of one delivery, the one with the greatest hash counts."""
    needed = dict.fromkeys([*period_sources(spec.PRESENT).values(), *keep])
    row = F.struct(*[c for c in needed if c != spec.KEY])
    order = F.struct(F.col(spec.EXTRACT_TS), F.xxhash64(*needed))
    latest = present_master.groupBy(spec.KEY).agg(F.max_by(row, order).alias("row")).select(spec.KEY, "row.*")
    view = period_view(latest.withColumn(MASTER, F.struct(*keep)), spec.PRESENT, with_outcome=False)
    return one_hot(scoring_feature_table(view), spec.ENCODED_COLUMNS, vocabulary)


def run_scoring(
    spark: SparkSession, root: str, stamp: str, min_prob: float = spec.MIN_RULE_PROBABILITY, overwrite: bool = False
) -> DataFrame:
    """Score every current subscriber of a stored run with its stored tree. Writes ``scores`` and the list of
    subscribers to target, ``targets``; returns the scores. A run without a stored tree is an error."""
    run = Run(spark, root, stamp, overwrite)
    if not is_complete(spark, run.path("model")):
        raise FileNotFoundError(f"{run.path('model')} is missing or incomplete: train the run first")
    tree = load_model(spark, run.path("model"))
    features = latest_scoring_features(run.load("present_master"), run.load("category_vocabulary"), ["avg_arpu_after"])
    scored = score(features, tree, keep=[spec.KEY, F.col(f"{MASTER}.avg_arpu_after")])
    targeted = F.round("prob_1", PROBABILITY_PLACES) >= min_prob
    rules = F.create_map(*[F.lit(x) for leaf, sql, _ in rule_rows(tree) for x in (leaf, sql)])
    scores = scored.select(
        spec.KEY, "leaf_node", "prob_1", targeted.alias("targeted"), F.when(targeted, rules[F.col("leaf_node")]).alias("sql"), "avg_arpu_after"
    )
    stored = run.stage("scores", lambda: scores)
    run.stage("targets", lambda: stored.where("targeted").drop("targeted"))
    return stored


def generate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score months 4-6 of every subscriber with the tree that a stored run was trained to, and list whom to target."""
    return run_scoring(spark, *stored_run(spark, data_dir, trained=True), overwrite=True)


def run_low_growth(spark: SparkSession, root: str, stamp: str, overwrite: bool = False) -> DataFrame:
    """Add the low-growth datasets to a stored run: ``low_growth_dataset``, its training and validation part, and
    ``low_growth_fitted``, every encoded row beside the master row it was made from. The split uses the run's
    own seed. Nothing else of the run is touched. Returns the numbers of rows per label."""
    run = Run(spark, root, stamp, overwrite)
    record = run.load("run_record").first()
    view = period_view(with_master(run.load("history_master")), spec.HISTORY, with_outcome=True)
    rows = run.stage("low_growth_fitted", lambda: one_hot(training_feature_table(view, "low_growth"), spec.ENCODED_COLUMNS))
    dataset = run.stage("low_growth_dataset", lambda: rows.drop(MASTER))
    parts = write_split(run, dataset, "low_growth_", record["train_fraction"], record["seed"])
    counted = {"rows": dataset, "train_rows": parts[0], "validation_rows": parts[1], "fitted_rows": rows}
    every = [df.select("label", *[F.lit(int(c == name)).alias(c) for c in counted]) for name, df in counted.items()]
    union = every[0]
    for other in every[1:]:
        union = union.union(other)
    return union.groupBy("label").agg(*[F.sum(c).alias(c) for c in counted])


# 30% of the keys fall in the training part; which ones follows from a seeded hash.
LOW_GROWTH_ROWS_SQL = """
SELECT CAST(CASE WHEN b.percent_change <= 15 AND NOT isnan(b.percent_change) THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS rows
""" + TRAINING_ROWS_SQL + "GROUP BY 1"


def low_growth_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the second label's datasets to a stored run, so that low-growth segments can be trained from it."""
    return run_low_growth(spark, *stored_run(spark, data_dir), overwrite=True)


def run_boosting(spark: SparkSession, root: str, stamp: str, seed: int = spec.SEED, overwrite: bool = False) -> DataFrame:
    """Fit boosted trees to a run's balanced training part. Writes the ``boosted_model`` and, as
    ``boosted_validation``, the probability of every validation row; returns both log losses per round."""
    run = Run(spark, root, stamp, overwrite)
    train, validation = run.load("training_part"), run.load("validation_part")
    balanced = balance_classes(train, seed=seed).checkpoint(eager=True)
    fitted = fit_boosted_trees(balanced, model_features(train))
    model = BoostedTrees.load(run.stage("boosted_model", lambda: fitted.table(spark).coalesce(1)))
    margins = run.stage("boosted_validation", lambda: _with_probability(boosted_margins(validation, model, [spec.KEY, "label"])))
    losses = log_losses(boosted_margins(balanced, model, ["label"])).withColumnRenamed("log_loss", "train_log_loss")
    return losses.join(log_losses(margins).withColumnRenamed("log_loss", "validation_log_loss"), "round", "left").orderBy("round")


def _with_probability(margins: DataFrame) -> DataFrame:
    return margins.withColumn("probability", 1 / (1 + F.exp(-F.element_at("margins", -1))))


def boosted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on a stored run and follow the loss on its training and validation part."""
    return run_boosting(spark, *stored_run(spark, data_dir), overwrite=True)


#: Sizes of tree that are compared, and into how many parts the training subscribers are dealt for it.
LEAF_CHOICES, FOLDS = (5, 10, 20, 40, 80), 5


def run_tuning(
    spark: SparkSession, root: str, stamp: str, sizes: Sequence[int] = LEAF_CHOICES, folds: int = FOLDS, seed: int = spec.SEED, overwrite: bool = False
) -> DataFrame:
    """Choose the number of leaves by cross-validation on a run's training part and store the tree of that size as
    ``tuned_model``. All rows of a subscriber share a fold. Trees grow best-first, so one fit for each fold holds the
    trees of all sizes; it is made on the balanced rows of the other folds. The fits run side by side, with one on all
    rows that holds the tree to store. Returns the counts of each size."""
    run = Run(spark, root, stamp, overwrite)
    train = run.load("training_part")
    fold = F.floor(seeded_fraction(seed + 1, F.col(spec.KEY)) * folds)
    features = model_features(train)

    def fit(rows: DataFrame) -> TreeModel:
        balanced = balance_classes(rows, seed=seed).checkpoint(eager=True)
        return fit_tree(balanced, features, max_leaves=max(sizes), max_depth=spec.MAX_DEPTH)

    def validate(i: int) -> list[tuple[int, int, int, int]]:
        """Size, label, prediction and number of the rows of fold ``i``, from one count per leaf of the largest tree."""
        largest = fit(train.where(fold != i))
        leaves = score(train.where(fold == i), largest, keep=["label"]).groupBy("leaf_node", "label").agg(F.count(F.lit(1)).alias("n")).collect()
        smaller = {size: largest.first_leaves(size) for size in sizes}
        return [(size, r["label"], int(tree.prob_1(largest.ancestor(r["leaf_node"], tree.node_count)) > 0.5), r["n"]) for size, tree in smaller.items() for r in leaves]

    with ThreadPoolExecutor(folds + 1) as pool:
        in_session = inheritable_thread_target(spark)
        whole = pool.submit(in_session(fit), train)
        found = [row for part in pool.map(in_session(validate), range(folds)) for row in part]
    counts = []
    for size in sorted(sizes):
        n = {(y, p): sum(r[3] for r in found if r[:3] == (size, y, p)) for y in (0, 1) for p in (0, 1)}
        counts.append({"max_leaves": size, "rows": sum(n.values()), "positives": n[1, 0] + n[1, 1], "true_positives": n[1, 1], "true_negatives": n[0, 0]})
    accuracy = {
        r["max_leaves"]: (Fraction(r["true_positives"], r["positives"]) + Fraction(r["true_negatives"], r["rows"] - r["positives"])) / 2 for r in counts
    }
    chosen = max(accuracy, key=lambda size: (accuracy[size], -size))
    save_model(whole.result().first_leaves(chosen), spark, run.path("tuned_model"), "overwrite" if overwrite else "errorifexists")
    rows = [(*r.values(), float(accuracy[r["max_leaves"]]), r["max_leaves"] == chosen) for r in counts]
    kind = "max_leaves int, rows long, positives long, true_positives long, true_negatives long, balanced_accuracy double, chosen boolean"
    return spark.createDataFrame(rows, kind)


def tune_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree sizes by cross-validation on a stored run and store the tree of the best size."""
    return run_tuning(spark, *stored_run(spark, data_dir), overwrite=True)


def profile_segments(scores: DataFrame, subscribers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How common each value of ``attributes`` is among a segment's members, compared with all ``subscribers``. Members
    are the targeted rows of ``scores``; a missing or empty value counts as ``NA``."""
    leaf = scores.where("targeted").select(spec.KEY, "leaf_node")
    cells = F.array(*[F.struct(F.lit(a).alias("attribute"), category_label(F.col(a).cast("string")).alias("value")) for a in attributes])
    rows = left_join_large(subscribers, leaf, spec.KEY).select("leaf_node", F.inline(cells))
    # Stored counts per value: shares of members and of all follow from them without the subscribers.
    counts = rows.groupBy("leaf_node", "attribute", "value").agg(F.count(F.lit(1)).alias("members")).checkpoint()
    everyone = counts.groupBy("attribute", "value").agg(F.sum("members").alias("subscribers"))
    all_of = lambda df, *by: df.where(F.col("attribute") == attributes[0]).groupBy(*by).agg(F.sum("members").alias("total"))
    shares = counts.join(everyone, ["attribute", "value"]).join(all_of(counts, "leaf_node"), "leaf_node").crossJoin(all_of(counts).withColumnRenamed("total", "all"))
    lift = (F.col("members") / F.col("total")) / (F.col("subscribers") / F.col("all"))
    return shares.select("leaf_node", "attribute", "value", "members", "subscribers", lift.alias("lift"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is in each segment that the stored run's scores target: packages, regions and customer groups."""
    root, stamp = stored_run(spark, data_dir, trained=True)
    run, t = Run(spark, root, stamp), Tables(spark, data_dir)
    scores = run.load("scores") if is_complete(spark, run.path("scores")) else run_scoring(spark, root, stamp, overwrite=True)
    own = ["mobile_segment", "ma_gender", "main_package_id_m6", "main_package_service_m6", "ontop_package_id_m6"]
    latest = latest_rows(t.subscriber_base, spec.KEY, spec.EXTRACT_TS, [spec.KEY, *own])
    region = t.profile_after.groupBy(spec.KEY).agg(F.min(trimmed("mobile_region")).alias("mobile_region"))
    return profile_segments(scores, left_join_large(latest, region, spec.KEY), [*own, "mobile_region"])


def ingest_export(spark: SparkSession, data_dir: str, root: str, stamp: str) -> DataFrame:
    """Load the raw subscriber export with its declared schema, store the distinct rows and set the
    exact copies aside (each copied row once, with its number of surplus copies); returns the
    stored distinct rows."""
    base = read_table(spark, data_dir, "subscriber_base")
    distinct, copies = split_exact_copies(base)
    run = Run(spark, root, stamp)
    stored = run.stage("subscriber_base", lambda: distinct)
    run.stage("subscriber_base_copies", lambda: copies)
    return stored


INGEST_SUBSCRIBER_BASE_SQL = "SELECT DISTINCT * FROM subscriber_base"


def ingest_subscriber_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the subscriber export: declared schema, exact copies set aside, distinct rows stored."""
    return ingest_export(spark, data_dir, work_path(spark, "ingest"), today_stamp())


def export_master(master: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``master`` as pipe-delimited text, as part files in the new folder ``path`` and as a single file in
    ``<path>_single``, and return both read back. Line breaks inside texts survive."""
    spark, single = master.sparkSession, f"{path}_single"
    write_delimited(master, path, "|")
    stored = read_delimited(spark, path, "|", schema=master.schema, line_breaks=True)
    write_single_file(stored, single, "|")
    return stored, read_delimited(spark, single, "|", schema=master.schema, line_breaks=True)


def delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scoring master as pipe-delimited text with a header, as a part-file folder and
    as a single-file copy; returns the export read back (part-file folder) with declared types."""
    return export_master(Stages.for_folder(spark, data_dir).present_master(), os.path.join(work_path(spark, "export"), "present_master"))[0]


def merge_deliveries(spark: SparkSession, stored_path: str, deliveries: DataFrame, output_path: str) -> DataFrame:
    """Merge new deliveries into the stored keyed subscriber table: per key the row with the newest
    extract time wins. The merged table is written as a new version at ``output_path`` (the stored
    version is left as it is) and returned from storage."""
    stored = spark.read.parquet(stored_path)
    merged = upsert_latest(stored, deliveries, spec.KEY, spec.EXTRACT_TS)
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)
