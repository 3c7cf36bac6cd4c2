"""A best-first Gini tree grown straight from sorted values, to check the fitted tree against.

It shares neither code nor results with the histogram search of ``segmint.operators.splits``: every pass counts
each node's rows per feature and distinct value, and running sums over the sorted values give every threshold. That is
slower, but there are no bins and no bounds that could be wrong. Ties and missing values follow the same rules.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.operators.cumulative import ordered_prefix_sums
from segmint.session import checkpoint_root

Choice = tuple[int, float, bool, int, int]  # feature, threshold, missing values left, rows and positives left


def _walk(choices: dict[str, Choice], value: Callable[[int], str], name: Callable[[str], object], place: str = "") -> str:
    """SQL for the node that a row reaches. A node's place is its way from the root, in letters L and R."""
    if place not in choices:
        return repr(name(place))
    f, threshold, missing_left, *_ = choices[place]
    test = f"coalesce({value(f)} <= double('{threshold!r}'), {str(missing_left).lower()})"
    return f"IF({test}, {_walk(choices, value, name, place + 'L')}, {_walk(choices, value, name, place + 'R')})"


def _gini_fall(n: int, p: int, nl: int, pl: int) -> Fraction:
    """Impurity of a node less that of its sides, each times its rows."""
    spread = lambda rows, positives: Fraction(2 * positives * (rows - positives), rows)
    return spread(n, p) - spread(nl, pl) - spread(n - nl, p - pl)


def _best_choices(rows: DataFrame, width: int, choices: dict[str, Choice], places: list[str]) -> dict[str, tuple[int, int, Choice | None]]:
    """Rows, positives and best split of the nodes at ``places``."""
    number = {place: i for i, place in enumerate(places)}
    routed = rows.withColumn("node", F.expr(_walk(choices, lambda f: f"x[{f}]", lambda p: number.get(p, -1)))).where("node >= 0")
    totals = {r["node"]: (r["n"], r["p"]) for r in routed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p")).collect()}
    out: dict[str, tuple[int, int, Choice | None]] = {place: (*totals.get(i, (0, 0)), None) for place, i in number.items()}
    cells = routed.select("node", "y", F.posexplode("x").alias("f", "v")).where("v IS NOT NULL")
    counts = cells.groupBy((F.col("node") * width + F.col("f")).alias("list"), "v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("p"))
    sums = ordered_prefix_sums(counts, "list", "v", ["n", "p"])
    # One row per open node.
    nodes = rows.sparkSession.createDataFrame([(i, *t) for i, t in totals.items()], "node long, rows long, positives long")
    spread = sums.withColumn("node", F.floor(F.col("list") / width)).join(F.broadcast(nodes), "node")
    sides = spread.select(
        "node", "rows", "positives", (F.col("list") % width).alias("f"), "v", "next_v",
        # Where a node has no missing values, later ones follow the larger side.
        F.explode(F.expr("""IF(n_total = rows, array(struct(2 * n_upto >= rows AS missing_left, n_upto AS nl, p_upto AS pl)),
            array(struct(false AS missing_left, n_upto AS nl, p_upto AS pl),
                  struct(true AS missing_left, n_upto + rows - n_total AS nl, p_upto + positives - p_total AS pl)))""")).alias("side"),
    ).select("*", "side.*").where("nl > 0 AND nl < rows")
    scored = sides.withColumn("score", F.expr("double(pl) * pl / nl + double(positives - pl) * (positives - pl) / (rows - nl)"))
    top = scored.groupBy("node").agg(F.max("score").alias("top"))
    # Near the top, equal counts are equally good: the first feature, lowest value and right side stand for them.
    near = scored.join(F.broadcast(top), "node").where("score >= top * (1 - 1e-9)")
    first = near.groupBy("node", "nl", "pl").agg(F.min(F.struct("f", "v", "missing_left", "next_v")).alias("at"))
    best: dict[int, tuple] = {}
    for r in first.collect():
        n, p = totals[r["node"]]
        f, v, missing_left, following = r["at"]
        middle = float("inf") if following is None else (v + following) / 2
        threshold = middle if following is None or v <= middle < following else v
        option = (_gini_fall(n, p, r["nl"], r["pl"]), -f, -v, not missing_left)
        if r["node"] not in best or option > best[r["node"]][0]:
            best[r["node"]] = option, (f, threshold, missing_left, r["nl"], r["pl"])
    for place, i in number.items():
        if i in best:
            out[place] = (*totals[i], best[i][1])
    return out


def sorted_tree_leaves(df: DataFrame, features: Sequence[str], label: str = "label", max_leaves: int = 80, max_depth: int = 14) -> Column:
    """Grow a tree on ``df`` and return the number of the leaf that a row of it reaches: the root is 0, and
    the k-th split makes 2k - 1 (left) and 2k."""
    checkpoint_root(df.sparkSession)
    quoted = ["`" + f.replace("`", "``") + "`" for f in features]
    value = [f"nanvl(double({q}), NULL)" for q in quoted]
    rows = df.select(F.col(label).cast("long").alias("y"), F.expr(f"array({', '.join(value)})").alias("x")).checkpoint()
    known: dict[str, tuple[int, int, Choice | None]] = {}
    waiting = [""]
    while waiting:
        known |= _best_choices(rows, len(features), choices if known else {}, waiting)
        # Grow the tree again from the root, as far as the best splits are known.
        choices, numbers, waiting, heap = {}, {"": 0}, [], []

        def open_node(place: str, n: int, p: int) -> None:
            if len(place) == max_depth or p in (0, n):
                return
            if place not in known:
                waiting.append(place)
            elif choice := known[place][2]:
                heapq.heappush(heap, (-_gini_fall(n, p, *choice[3:]), numbers[place], place))

        open_node("", *known[""][:2])
        while heap and len(choices) < max_leaves - 1:
            place = heapq.heappop(heap)[2]
            n, p, choice = known[place]
            choices[place] = choice
            numbers |= {place + "L": 2 * len(choices) - 1, place + "R": 2 * len(choices)}
            open_node(place + "L", *choice[3:])
            open_node(place + "R", n - choice[3], p - choice[4])
    return F.expr(_walk(choices, value.__getitem__, numbers.__getitem__))
