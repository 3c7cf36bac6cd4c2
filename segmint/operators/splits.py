"""The best split of each tree node, found in passes over binned rows.

A row is stored once as two packed arrays: the bin of every feature and its value. A pass routes rows to
nodes, and each task adds up rows, targets and the range of values per (node, feature, bin); what it sends on
has the size of these histograms, however many rows it read. Running sums over the bins give the quality of
every threshold between two bins.

For a 0/1 target the search can be made exact. The quality of a split is convex in the two class counts, so
its value at the corners of what a bin could send left bounds every threshold inside the bin. Only bins whose
bound reaches the best split so far are opened, and their distinct values are searched one by one.

Splits are compared by exact fractions, so equal ones tie whatever the order of the sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins per feature, at most 255, so that a bin fits a byte. More bins leave fewer values to search one by one.
BINS = 255
#: Rows that are counted at a time: with their node's part of the histograms they fit a core's cache.
BLOCK = 512
#: How near floating-point qualities must be to be compared exactly.
NEAR = 1e-9

Route = Callable[[np.ndarray], np.ndarray]  # values of some rows -> node of each
Target = Callable[[np.ndarray, np.ndarray], np.ndarray]  # labels and values -> whole numbers


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Split(NamedTuple):
    """``x <= threshold`` goes left, and missing values if ``missing_left``; that sends ``rows`` with ``total`` targets left."""

    feature: int
    threshold: float
    missing_left: bool
    rows: int
    total: int


def quality(rows: int, total: int, all_rows: int, all_total: int) -> Fraction:
    """Sum over both sides of total² / rows. The greater, the lower the impurity (for 0/1 targets) or squared error."""
    return Fraction(total * total, rows) + Fraction((all_total - total) ** 2, all_rows - rows)


def feature_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Columns as doubles, NaN where a value is missing."""
    return [pc.fill_null(pc.cast(c, pa.float64()), math.nan).to_numpy() for c in batch.columns]


def bin_edges(df: DataFrame, features: Sequence[str], bins: int = BINS) -> dict[str, list[float]]:
    """Upper edges of each feature's bins: quantiles of its distinct values, so a feature with fewer
    than ``bins`` values has one bin for each. Features that cannot split (fewer than two distinct
    values, a missing value counting as one) are left out."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(v) for v in feature_columns(batch)]
            names = np.repeat(np.arange(len(found)), [len(v) for v in found])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.concatenate(found), from_pandas=True)], names=["f", "v"])

    values = df.select(*map(quoted, features)).mapInArrow(distinct, "f long, v double").distinct()
    cuts = F.percentile_approx("v", [k / bins for k in range(1, bins)], 10 * bins)
    found = values.groupBy("f").agg(F.count(F.lit(1)).alias("n"), cuts.alias("cuts")).where("n > 1").collect()
    return {features[r["f"]]: sorted(set(r["cuts"])) for r in sorted(found)}


def binned_rows(df: DataFrame, label: str, edges: dict[str, list[float]]) -> DataFrame:
    """``label`` (long), ``bins`` (a byte for each feature: the number of edges below its value, or one more
    than the last bin if it is missing) and ``vals`` (a double for each feature, NaN if missing)."""
    cuts = [np.array(e) for e in edges.values()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(feature_columns(batch.drop_columns([label])))
            bins = np.empty(values.shape, np.uint8)
            for j, e in enumerate(cuts):  # NaN sorts behind every edge
                bins[:, j] = np.searchsorted(e, values[:, j]) + np.isnan(values[:, j])
            packed = [pa.array([row.tobytes() for row in m], pa.binary()) for m in (bins, values)]
            yield pa.RecordBatch.from_arrays([pc.cast(batch.column(label), pa.int64()), *packed], names=["label", "bins", "vals"])

    return df.select(quoted(label), *map(quoted, edges)).mapInArrow(cut, "label long, bins binary, vals binary")


def packed(column: pa.BinaryArray) -> memoryview | bytes:
    """All bytes of a column without nulls, where they lie in memory."""
    if not len(column):
        return b""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)
    return memoryview(data)[ends[column.offset] : ends[column.offset + len(column)]]


def unpack(batch: pa.RecordBatch, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, bins and values of a batch of binned rows."""
    bins, values = (packed(batch.column(c)) for c in ("bins", "vals"))
    shape = (-1, features)
    return batch.column("label").to_numpy(), np.frombuffer(bins, np.uint8).reshape(shape), np.frombuffer(values).reshape(shape)


def _qualities(rows: np.ndarray, total: np.ndarray, all_rows: int, all_total: int) -> np.ndarray:
    """``quality`` in floating point; minus infinity where a side is empty."""
    rows, total, other = rows.astype(float), total.astype(float), all_rows - rows.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        q = total * total / rows + (all_total - total) ** 2 / other
    return np.where((rows > 0) & (other > 0), q, -math.inf)


class Node(NamedTuple):
    """Rows and targets of a node, and of those among them whose feature is missing."""

    rows: int
    total: int
    absent: int
    absent_total: int

    def both_sides(self, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Better quality of sending missing values, which ``rows`` and ``total`` hold, left or right."""
        right = _qualities(rows - self.absent, total - self.absent_total, self.rows, self.total)
        return np.maximum(_qualities(rows, total, self.rows, self.total), right)

    def exact(self, rows: int, total: int) -> tuple[Fraction, bool, int, int] | None:
        """Quality, side of missing values, and what goes left. Missing values go left only if that is better;
        where there are none, to the larger side."""
        options = []
        for left, n, t in ((False, rows - self.absent, total - self.absent_total), (True, rows, total)):
            if 0 < n < self.rows:
                options.append((quality(n, t, self.rows, self.total), left, n, t))
        if not options:
            return None
        if not self.absent:
            return options[0][0], 2 * rows >= self.rows, rows, total
        return max(options, key=lambda o: (o[0], not o[1]))

    def best(self, feature: int, rows: np.ndarray, total: np.ndarray, value: np.ndarray, following: np.ndarray) -> tuple[Fraction, Split] | None:
        """The best threshold above one of the ascending values ``value``, with ``rows`` and ``total`` up to there
        (missing ones included); the lowest of equal ones. Behind the last value, only missing ones go right."""
        found = self.both_sides(rows, total)
        if not len(found) or (top := found.max()) == -math.inf:
            return None
        chosen = None
        for i in np.flatnonzero(found >= top - NEAR * abs(top)).tolist():
            option = self.exact(int(rows[i]), int(total[i]))
            if chosen is None or option[0] > chosen[0][0]:
                chosen = option, i
        (score, left, n, t), i = chosen
        low, high = float(value[i]), float(following[i])
        middle = (low + high) / 2
        return score, Split(feature, middle if low <= middle < high or high == math.inf else low, left, n, t)


_FOUND = "node long, f long, rows long, total long, absent long, absent_total long, threshold double, missing_left boolean, left_rows long, left_total long"
_OPEN = "open_bins array<long>, open_rows array<long>, open_total array<long>, open_quality array<double>"


def best_splits(
    table: DataFrame, sizes: Sequence[int], nodes: Sequence[int], route: Route, target: Target | None = None
) -> dict[int, tuple[int, int, Split | None]]:
    """Rows, total and best split of each of ``nodes`` over binned rows; ``sizes`` has the number of edges of each
    feature. Without ``target``, the 0/1 label counts and splits are exact; with one, thresholds lie between bins.
    Ties go to the earlier feature, then to the lower threshold."""
    features, exact = len(sizes), target is None
    begins = np.cumsum([0, *(n + 2 for n in sizes)])  # a feature's bins, then one for missing values
    width, wanted = int(begins[-1]), np.array(sorted(nodes))

    def cells(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the rows in the wanted nodes, node after node and a block at a time: place in the histograms, target, values."""
        label, bins, values = unpack(batch, features)
        node = route(values)
        place = np.minimum(np.searchsorted(wanted, node), len(wanted) - 1)
        here = np.flatnonzero(wanted[place] == node)
        here = here[np.argsort(place[here], kind="stable")]
        y = label if exact else target(label, values)
        for block in np.split(here, range(BLOCK, len(here), BLOCK)):
            yield place[block, None] * width + begins[:-1] + bins[block], y[block], values[block]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(wanted) * width
        rows, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        low, high = np.full(size, math.inf), np.full(size, -math.inf)
        for at, y, values in (block for batch in batches for block in cells(batch)):
            flat, some = at.ravel(), np.flatnonzero(y)
            np.add.at(rows, flat, 1)
            np.add.at(total, at[some].ravel(), np.repeat(y[some], features))
            np.fmin.at(low, flat, values.ravel())
            np.fmax.at(high, flat, values.ravel())
        used = np.flatnonzero(rows.reshape(-1, width).any(axis=1))
        if len(used):
            lists = np.concatenate([[0], (begins[1:] + width * np.arange(len(used))[:, None]).ravel()]).astype(np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(lists), pa.array(x.reshape(-1, width)[used].ravel())) for x in (rows, total, low, high)]
            names = [pa.array(np.repeat(wanted[used], features)), pa.array(np.tile(np.arange(features), len(used)))]
            yield pa.RecordBatch.from_arrays([*names, *columns], names=["node", "f", "rows", "total", "low", "high"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            edges = batch.column(2).offsets.to_numpy()
            parts = [batch.column(c).values.to_numpy() for c in range(2, 6)]
            for key, a, b in zip(keys, edges, edges[1:], strict=False):
                new = [p[a:b] for p in parts]
                old = merged.get(key)
                merged[key] = [f(x, y) for f, x, y in zip((np.add, np.add, np.minimum, np.maximum), old, new, strict=True)] if old else new
        out = []
        for (node, f), (rows, total, low, high) in merged.items():
            whole = Node(int(rows.sum()), int(total.sum()), int(rows[-1]), int(total[-1]))
            filled = np.flatnonzero(rows[:-1])
            n, t, low, high = (x[filled] for x in (rows, total, low, high))
            upto, total_upto = whole.absent + np.cumsum(n), whole.absent_total + np.cumsum(t)
            found = whole.best(f, upto, total_upto, high, np.append(low[1:], math.inf))
            opened = [np.zeros(0)] * 4
            if exact and len(filled):
                before, total_before = upto - n, total_upto - t
                # A bin's rows of one class go left, those of the other stay. All or none are thresholds between bins.
                bound = np.maximum(whole.both_sides(before + t, total_upto), whole.both_sides(upto - t, total_before))
                best = float(found[0]) if found else 0.0
                inside = np.flatnonzero((low < high) & (bound >= best - NEAR * abs(best)))
                opened = [x[inside] for x in (filled, before, total_before, bound)]
            split = found[1] if found else (f, None, None, None, None)
            out.append((node, f, *whole, *split[1:], *(x.tolist() for x in opened)))
        if out:
            kinds = [*[pa.int64()] * 6, pa.float64(), pa.bool_(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.float64())]
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in f"{_FOUND}, {_OPEN}".split(", ")])

    histograms = "node long, f long, rows array<long>, total array<long>, low array<double>, high array<double>"
    # A given number of partitions is kept, however small the histograms: their work is in the search.
    spread = min(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), len(wanted) * features)
    found = table.mapInArrow(count, histograms).repartition(spread, "node", "f").mapInArrow(merge, f"{_FOUND}, {_OPEN}").collect()

    wholes: dict[int, Node] = {}
    best: dict[int, tuple[Fraction, int, float, Split]] = {}

    def offer(node: int, whole: Node, split: Split) -> None:
        option = (quality(split.rows, split.total, whole.rows, whole.total), -split.feature, -split.threshold, split)
        if node not in best or option[:3] > best[node][:3]:
            best[node] = option

    for r in found:
        wholes[r.node] = whole = Node(r.rows, r.total, r.absent, r.absent_total)
        if r.threshold is not None:
            offer(r.node, whole, Split(r.f, r.threshold, r.missing_left, r.left_rows, r.left_total))
    top = {node: float(score) * (1 - NEAR) for node, (score, *_) in best.items()}
    opened = [
        (r.node, r.f, b, rows, total, Node(r.rows, r.total, r.absent, r.absent_total))
        for r in found
        for b, rows, total, bound in zip(r.open_bins, r.open_rows, r.open_total, r.open_quality, strict=True)
        if bound >= top.get(r.node, -math.inf)
    ]
    if opened:
        for number, split in _search_bins(table, opened, cells, begins, wanted):
            offer(opened[number][0], opened[number][-1], split)
    return {node: (whole.rows, whole.total, best[node][-1] if node in best else None) for node, whole in wholes.items()}


def _search_bins(table: DataFrame, opened: list[tuple], cells: Callable, begins: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, Split]]:
    """The best threshold between two distinct values of each opened bin, by its place in ``opened``."""
    number = np.full(len(wanted) * int(begins[-1]), -1, np.int32)
    for i, (node, f, b, *_) in enumerate(opened):
        number[np.searchsorted(wanted, node) * begins[-1] + begins[f] + b] = i

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, y, v in cells(batch):
                bins = number[at]
                row, column = np.nonzero(bins >= 0)
                found.append((bins[row, column].astype(np.int64), v[row, column], y[row]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["bin", "v", "y"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Values come in order of bin and value; of what was read before, only the last value and sums are kept."""
        best: dict[int, tuple[Fraction, Split]] = {}
        now, last, rows, total = None, math.nan, 0, 0
        for batch in batches:
            bins, v, n, y = (c.to_numpy() for c in batch.columns)
            for i, places in groupby(range(len(bins)), bins.__getitem__):
                places = list(places)
                part = slice(places[0], places[-1] + 1)
                _, f, _, before, total_before, whole = opened[i]
                if i != now:
                    now, last, rows, total = i, None, before, total_before
                upto, total_upto, own = rows + np.cumsum(n[part]), total + np.cumsum(y[part]), v[part]
                # Thresholds lie between a value and the next: the last one waits for the next batch.
                at = [np.append(x, z) for x, z in (([rows], upto[:-1]), ([total], total_upto[:-1]), ([last or 0.0], own[:-1]))]
                skip = int(last is None)
                found = whole.best(f, *(x[skip:] for x in at), own[skip:])
                if found and (i not in best or found[0] > best[i][0]):
                    best[i] = found
                last, rows, total = float(own[-1]), int(upto[-1]), int(total_upto[-1])
        if best:
            columns = zip(*((int(i), s.threshold, s.missing_left, s.rows, s.total) for i, (_, s) in best.items()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in columns], names=["bin", "threshold", "missing_left", "left_rows", "left_total"])

    distinct = table.mapInArrow(values, "bin long, v double, y long").groupBy("bin", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    ordered = distinct.repartition("bin").sortWithinPartitions("bin", "v")
    for r in ordered.mapInArrow(search, "bin long, threshold double, missing_left boolean, left_rows long, left_total long").collect():
        yield r.bin, Split(opened[r.bin][1], r.threshold, r.missing_left, r.left_rows, r.left_total)
