"""Operators on small tables built here, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions import trimmed
from segmint.operators.columns import period_averages
from segmint.operators.cumulative import ordered_prefix_sums
from segmint.operators.encode import category_vocabulary, collect_vocabulary, one_hot
from segmint.operators.fill import (
    absolute_span,
    cap_unlimited,
    encode_yes_no,
    fill_constants,
    fill_means,
    replace_token,
    replace_token_with_mean,
)
from segmint.operators.flags import exclude_flagged, filter_class, label_at_least, label_at_most, positive_flag
from segmint.operators.joins import broadcast_if_small, consolidate, join_extension, join_profile, row_bytes, rows_in_leaves
from segmint.operators.rows import first_per_group
from segmint.operators.snapshot import latest_rows, split_exact_copies, upsert_latest
from segmint.plans.mining import feature_matrix_of
from segmint.plans.preprocess import split_dataset


def values(df, col, order="i"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_fill_means_uses_mean_as_double(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (3, 2)], "i int, x int")
    assert values(fill_means(df, ["x"]), "x") == [1.0, 1.5, 2.0]


def test_replace_token_with_mean_treats_null_as_token(spark):
    df = spark.createDataFrame([(1, "20"), (2, "NA"), (3, "40"), (4, None)], "i int, age string")
    assert values(replace_token_with_mean(df, "age"), "age") == [20.0, 30.0, 40.0, 30.0]


def test_quota_recoding(spark):
    df = spark.createDataFrame([(1, "Unlimited"), (2, "500"), (3, None)], "i int, q string")
    capped = cap_unlimited(df, "q", spec.UNLIMITED_QUOTA)
    assert values(capped, "q") == ["999999", "500", None]
    filled = fill_constants(capped, {"q": "NA"})
    assert values(replace_token(filled, {"q": -1}), "q") == [999999.0, 500.0, -1.0]


def test_replace_token_matches_whole_values(spark):
    df = spark.createDataFrame([(1, "NANA"), (2, " NA "), (3, "7")], "i int, v string")
    assert values(replace_token(df, {"v": 0.0}), "v") == [None, 0.0, 7.0]


def test_encode_yes_no(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "N"), (3, "NA"), (4, " y")], "i int, f string")
    assert values(encode_yes_no(df, ["f"]), "f") == [1, 0, None, 1]


def test_absolute_span_ignores_midnight(spark):
    df = spark.createDataFrame([(1, 5, 17), (2, 22, 6), (3, None, 6)], "i int, s int, e int")
    out = absolute_span(df, "s", "e", "h")
    assert out.columns == ["i", "h"]
    assert values(out, "h") == [12, 16, None]


def test_period_average_null_if_any_month_null(spark):
    df = spark.createDataFrame([(1, 3, 6, 12), (2, 3, None, 12)], "i int, x_p1 int, x_p2 int, x_p3 int")
    assert values(period_averages(df, ["x"]), "avg_x_p") == [7.0, None]


def test_flags_and_labels(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 20.0), (2, 0.0, 19.99), (3, -1.0, 15.0), (4, None, -30.0), (5, None, None), (6, 1.0, float("nan"))],
        "i int, d double, pc double",
    )
    assert values(positive_flag(df, "d", "f"), "f") == [1, 0, 0, 0, 0, 1]
    assert values(label_at_least(df, "pc", 20), "label") == [1, 0, 0, 0, 0, 0]
    assert values(label_at_most(df, "pc", 15), "label") == [0, 0, 1, 1, 0, 0]


def test_exclude_flagged_drops_null_flags(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "i int, flag int")
    out = exclude_flagged(df, "flag")
    assert out.columns == ["i"] and values(out, "i") == [1]


def test_join_extension_keeps_grain_of_plain_left_join(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k long, x string")
    ext = spark.createDataFrame([(1, 10), (1, 11), (None, 12)], "k long, y int")
    out = join_extension(base, ext, "k")
    assert sorted((r["k"], r["y"]) for r in out.collect()) == [(1, 10), (1, 11), (2, None)]


def test_one_hot_vocabulary_order_nulls_and_unseen(spark):
    fit = spark.createDataFrame([(1, "M"), (2, "F"), (3, None)], "i int, g string")
    vocab = category_vocabulary(fit, ["g"])
    assert [(r["value"], r["ordinal"], r["output_name"]) for r in vocab.orderBy("ordinal").collect()] == [
        (None, 1, "g_None"),
        ("F", 2, "g_F"),
        ("M", 3, "g_M"),
    ]
    other = spark.createDataFrame([(9, "X"), (8, None)], "i int, g string")
    out = one_hot(other, ["g"], vocab)
    assert out.columns == ["i", "g_None", "g_F", "g_M"]
    rows = {r["i"]: (r["g_None"], r["g_F"], r["g_M"]) for r in out.collect()}
    assert rows == {9: (0, 0, 0), 8: (1, 0, 0)}


def test_vocabulary_names_are_sanitised_and_clashes_numbered(spark):
    df = spark.createDataFrame([("a b",), ("A b",), ("é",), ("z",)], "c string")
    names = {r["value"]: r["output_name"] for r in category_vocabulary(df, ["c"]).collect()}
    # Code-point order: "A b" < "a b" < "z" < "é".
    assert names == {"A b": "c_A_b_1", "a b": "c_a_b_2", "z": "c_z", "é": "c__"}


def test_latest_rows_and_copies(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (2, 5, "only")], "k long, ts int, v string"
    )
    latest = {r["k"]: r["v"] for r in latest_rows(df, "k", "ts").collect()}
    assert latest == {1: "new", 2: "only"}
    distinct, copies = split_exact_copies(df)
    assert distinct.count() == 3 and copies.count() == 1


def test_upsert_newest_wins(spark):
    stored = spark.createDataFrame([(1, 5, "a"), (2, 5, "b")], "k long, ts int, v string")
    incoming = spark.createDataFrame([(1, 7, "a2"), (2, 3, "stale"), (3, 1, "c")], "k long, ts int, v string")
    out = {r["k"]: r["v"] for r in upsert_latest(stored, incoming, "k", "ts").collect()}
    assert out == {1: "a2", 2: "b", 3: "c"}


def test_split_is_repeatable_disjoint_and_near_thirty_percent(spark):
    keys = spark.range(20_000).select(F.col("id").alias(spec.KEY))
    a = split_dataset(keys).collect()
    b = split_dataset(keys.repartition(7).orderBy(F.desc(spec.KEY))).collect()
    assert {r[spec.KEY]: r["split"] for r in a} == {r[spec.KEY]: r["split"] for r in b}
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert abs(share - 0.3) < 0.02
    other_seed = {r[spec.KEY]: r["split"] for r in split_dataset(keys, seed=7).collect()}
    assert other_seed != {r[spec.KEY]: r["split"] for r in a}


def test_fill_constants_text_default_on_numeric_column_keeps_values(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None)], "i int, x double")
    assert values(fill_constants(df, {"x": "NA", "absent": 0}), "x") == ["2.5", "NA"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_vocabulary_independent_of_partitioning(spark, partitions):
    df = spark.createDataFrame([(v,) for v in ["b", "a", None, "a", "c"]], "c string").repartition(partitions)
    assert [r["value"] for r in category_vocabulary(df, ["c"]).orderBy("ordinal").collect()] == [None, "a", "b", "c"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_prefix_sums_across_partitions(spark, partitions):
    rows = [(g, float(v), v % 3 + 1) for g in range(3) for v in range(0, 40 * (g + 1), g + 1)]
    df = spark.createDataFrame(rows, "g int, v double, n long")
    got = {(r["g"], r["v"]): (r["n_upto"], r["n_total"], r["next_v"]) for r in ordered_prefix_sums(df, "g", "v", ["n"], partitions).collect()}
    for g in range(3):
        mine = sorted((v, n) for gg, v, n in rows if gg == g)
        total = sum(n for _, n in mine)
        running = 0
        for i, (v, n) in enumerate(mine):
            running += n
            nxt = mine[i + 1][0] if i + 1 < len(mine) else None
            assert got[(g, v)] == (running, total, nxt)


def test_vocabulary_holds_thousands_of_values(spark):
    df = spark.range(2_500).selectExpr("CAST(id AS STRING) AS c")
    found = collect_vocabulary(category_vocabulary(df, ["c"]))
    assert [value for value, _ in found["c"]] == sorted(map(str, range(2_500)))


def test_means_are_taken_when_the_result_is_asked_for(spark):
    df = spark.createDataFrame([(1, None, "NA")], "i int, x int, age string")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = len(jobs(None))
    filled = replace_token_with_mean(fill_means(df, ["x"]), "age")
    assert len(jobs(None)) == before
    assert filled.first() == (1, None, None)  # no value to average


def test_first_row_of_each_group(spark):
    rows = [(1, 5, "b"), (1, 3, "z"), (1, 3, "a"), (None, 2, None), (2, None, "n"), (2, 1, "y")]
    df = spark.createDataFrame(rows, "g int, k int, v string").repartition(4)
    # A null sorts first.
    assert set(first_per_group(df, "g", ["k", "v"]).collect()) == {(1, 3, "a"), (None, 2, None), (2, None, "n")}


def test_rows_of_one_class(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1)], "i int, predict int")
    assert values(filter_class(df, "predict", 1), "i") == [1, 4]
    assert values(filter_class(df, "predict", 0), "i") == [2]


def test_features_are_joined_to_every_master_row(spark):
    master = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, m string")
    features = spark.createDataFrame([(1, 0.5), (1, 0.7), (3, 0.9), (None, 1.0)], "k int, f double")
    out = consolidate(master, features, "k").orderBy("m", "f").collect()
    assert out == [(1, "a", 0.5), (1, "a", 0.7), (1, "b", 0.5), (1, "b", 0.7), (2, "c", None), (None, "d", None)]


def test_rows_in_leaves_keep_copies_once(spark):
    scored = spark.createDataFrame([(1, 4), (1, 4), (2, 5), (3, None)], "i int, leaf_node int")
    leaves = spark.createDataFrame([(4,), (4,), (7,), (None,)], "leaf_node int")
    assert values(rows_in_leaves(scored, leaves), "i") == [1, 1]


def test_feature_matrix_is_numeric(spark):
    df = spark.createDataFrame([(7, 1, 3, None, "text", 2)], f"{spec.KEY} long, label int, a int, b float, c string, draw long")
    matrix = feature_matrix_of(df)
    assert dict(matrix.dtypes) == {spec.KEY: "bigint", "label": "int", "a": "double", "b": "double"}
    assert matrix.first() == (7, 1, 3.0, None)


def test_broadcasts_are_chosen_by_bytes(spark):
    df = spark.createDataFrame([(1, "é" * 50), (2, None)], "i int, t string")
    assert df.agg(F.sum(row_bytes(df))).first()[0] == 2 * 24 + 100
    assert broadcast_if_small(df, 147) is df and broadcast_if_small(df, 148) is not df
    assert broadcast_if_small(df.limit(0), 0) is not df


def test_tables_that_grow_with_the_subscribers_are_never_broadcast(spark):
    keys = spark.range(50).withColumnRenamed("id", "k")
    for joined in (join_extension(keys, keys, "k"), join_profile(keys, keys, "k", []), consolidate(keys, keys, "k")):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert joined.count() == 50


def test_trimmed_removes_unicode_white_space_without_regular_expressions(spark):
    spaces = ["", *(chr(i) for i in range(1, 0x3001) if chr(i).isspace() and not 0x1C <= i <= 0x1F)]
    texts = [(s + core + s, core) for s in spaces for core in ("a b", "é", "\u200b", "x\x1c", "")] + [(None, None)]
    rows = spark.createDataFrame(texts, "t string, core string")
    out = rows.select(trimmed("t").alias("got"), "core")
    assert out.where("NOT got <=> core").count() == 0
    assert "regexp" not in out._jdf.queryExecution().optimizedPlan().toString()
