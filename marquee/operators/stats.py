"""Sales against screens: least-squares lines, correlations, bubble sizes, bands.

Moments are exact: sums of x, y, x*x, y*y and x*y are taken in 38-digit
decimals, which Spark aggregates partially on every map task like any sum.
The centred cross products ``n*Sxy - Sx*Sy`` are therefore exact integers
and no cancellation can occur; they are turned into doubles only for the
final divisions.  A zero variance gives null instead of an error.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import AREA_PERIOD



def _d(c: str) -> Column:
    return F.col(c).cast("decimal(20,0)")


def moments(df: DataFrame, by: Sequence[str], x: str, y: str, prefix: str = "") -> list[Column]:
    """Aggregate expressions for n and the exact centred cross products of (x, y)."""
    n = F.count(F.lit(1))
    sx, sy = F.sum(_d(x)), F.sum(_d(y))
    sxx, syy, sxy = F.sum(_d(x) * _d(x)), F.sum(_d(y) * _d(y)), F.sum(_d(x) * _d(y))
    return [n.alias(f"{prefix}n"), sx.alias(f"{prefix}sx"), sy.alias(f"{prefix}sy"),
            (n * sxx - sx * sx).alias(f"{prefix}dxx"), (n * syy - sy * sy).alias(f"{prefix}dyy"),
            (n * sxy - sx * sy).alias(f"{prefix}dxy")]


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def correlation(dxx: str, dyy: str, dxy: str, n: str) -> Column:
    """Pearson correlation from centred products, clamped to [-1, 1]; null if degenerate."""
    r = _dbl(dxy) / F.sqrt(_dbl(dxx) * _dbl(dyy))
    ok = (F.col(n) >= 2) & (F.col(dxx) > 0) & (F.col(dyy) > 0)
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def fit_columns(prefix: str = "") -> list[Column]:
    """slope, intercept and r of y on x from the columns of :func:`moments`."""
    p = prefix
    ok = (F.col(f"{p}n") >= 2) & (F.col(f"{p}dxx") > 0)
    slope = F.when(ok, _dbl(f"{p}dxy") / _dbl(f"{p}dxx"))
    intercept = F.when(ok, (_dbl(f"{p}sy") - slope * _dbl(f"{p}sx")) / _dbl(f"{p}n"))
    r = correlation(f"{p}dxx", f"{p}dyy", f"{p}dxy", f"{p}n")
    return [slope.alias("slope"), intercept.alias("intercept"), r.alias("pearson_r")]


def line_fit(points: DataFrame, by: Sequence[str] = AREA_PERIOD, x: str = "sales",
             y: str = "screens") -> DataFrame:
    """Per group: n, slope, intercept and Pearson r of the least-squares line of y on x."""
    return (points.groupBy(*by).agg(*moments(points, by, x, y))
            .select(*by, "n", *fit_columns()))


def sales_screens_fit(points: DataFrame, by: Sequence[str] = AREA_PERIOD) -> DataFrame:
    """The line of screens on sales, slope per million sales units, and r squared."""
    return (line_fit(points, by)
            .select(*by, "n", (F.col("slope") * F.lit(1000000.0)).alias("slope_per_million"),
                    "intercept", (F.col("pearson_r") * F.col("pearson_r")).alias("r2")))


def sales_screens_corr(points: DataFrame, by: Sequence[str] = AREA_PERIOD) -> DataFrame:
    return line_fit(points, by).select(*by, "n", "pearson_r")


def pair_correlations(rows: DataFrame, pairs: dict[str, tuple[str, str]],
                      by: Sequence[str] = AREA_PERIOD) -> DataFrame:
    """Several Pearson correlations per group in one aggregate pass."""
    aggs, outs = [F.count(F.lit(1)).alias("n")], []
    for name, (a, b) in pairs.items():
        aggs += moments(rows, by, a, b, prefix=f"_{name}_")[3:]
        outs.append(correlation(f"_{name}_dxx", f"_{name}_dyy", f"_{name}_dxy", "n").alias(name))
    return rows.groupBy(*by).agg(*aggs).select(*by, "n", *outs)


def bubble_scale(points: DataFrame, value: str = "screens", by: Sequence[str] = ("area_code",),
                 lo: float = 40.0, hi: float = 400.0, out: str = "size") -> DataFrame:
    """Map ``value`` linearly from its least..greatest within ``by`` onto ``lo``..``hi``.

    A constant value maps to ``lo``.  The window groups hold the points of one
    area, a number bounded by the sample size times the quarters.
    """
    w = Window.partitionBy(*by)
    vmin, vmax = F.min(value).over(w), F.max(value).over(w)
    span = vmax - vmin
    size = F.when(span == 0, F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (F.col(value) - vmin) / span)
    return points.withColumn(out, size)


def apply_line(df: DataFrame, fits: DataFrame, by: Sequence[str] = AREA_PERIOD,
               x: str = "sales", out: str = "fitted") -> DataFrame:
    """Join each row to its group's line and evaluate ``intercept + slope * x``."""
    joined = df.join(fits.select(*by, "slope", "intercept", "pearson_r"), list(by), "left")
    return joined.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x).cast("double"))


BAND_SCHEMA = ("grid_index int, x double, fit double, lo double, hi double")


def _bands(by: Sequence[str], n_boot: int, grid: int, level: float, seed: int, min_points: int):
    """The bootstrap of each group in a frame of points, vectorised with numpy over the group's resamples."""
    alpha = (1.0 - level) / 2.0

    def quantile(ordered, share):
        """The quantile of each row of sorted values, linear between neighbours."""
        place = share * (ordered.shape[1] - 1)
        below = int(place)
        above = min(below + 1, ordered.shape[1] - 1)
        return ordered[:, below] + (ordered[:, above] - ordered[:, below]) * (place - below)

    def band(key, x, y):
        import numpy as np

        n = len(x)
        # Draws depend only on the seed and the group key, never on partitioning.
        digest = [zlib.crc32(repr(k).encode("utf-8")) for k in key]
        rng = np.random.default_rng([int(seed), *digest])
        idx = rng.integers(0, n, size=(n_boot, n))
        xs, ys = x[idx], y[idx]
        mx, my = xs.mean(axis=1, keepdims=True), ys.mean(axis=1, keepdims=True)
        dx = xs - mx
        vxx, vxy = (dx * dx).sum(axis=1), (dx * (ys - my)).sum(axis=1)
        keep = xs.min(axis=1) < xs.max(axis=1)
        slope = vxy[keep] / vxx[keep]
        intercept = my[keep, 0] - slope * mx[keep, 0]
        gx = np.linspace(x.min(), x.max(), grid)
        # one row per grid point: sorting along rows is several times faster than percentiles down columns
        values = intercept + slope * gx[:, None]
        values.sort(axis=1)
        cx, cy = x - x.mean(), y - y.mean()
        s = (cx * cy).sum() / (cx * cx).sum()
        a = y.mean() - s * x.mean()
        return gx, a + s * gx, quantile(values, alpha), quantile(values, 1 - alpha)

    def run(pdf):
        import numpy as np
        import pandas as pd

        group = pdf.groupby(by, dropna=False, sort=False).ngroup().to_numpy()
        x, y = pdf["x"].to_numpy(dtype="float64"), pdf["y"].to_numpy(dtype="float64")
        order = np.lexsort((y, x, group))
        x, y, keys = x[order], y[order], [pdf[c].to_numpy()[order] for c in by]
        ends = [*(np.flatnonzero(np.diff(group[order])) + 1), len(order)]
        firsts, found = [], []
        for start, end in zip([0, *ends], ends):
            if end - start >= min_points and x[start] < x[end - 1]:
                firsts.append(start)
                found.append(band([k[start] for k in keys], x[start:end], y[start:end]))
        columns = {c: np.repeat(k[firsts], grid) if firsts else k[:0] for c, k in zip(by, keys)}
        columns["grid_index"] = np.tile(np.arange(grid, dtype="int32"), len(found))
        for i, c in enumerate(("x", "fit", "lo", "hi")):
            columns[c] = np.concatenate([one[i] for one in found]) if found else x[:0]
        return pd.DataFrame(columns)

    return run


def confidence_band(points: DataFrame, by: Sequence[str] = AREA_PERIOD, x: str = "sales",
                    y: str = "screens", n_boot: int = 1000, grid: int = 100,
                    level: float = 0.95, seed: int = 0, min_points: int = 3) -> DataFrame:
    """Bootstrap band around each group's line of y on x, on an even grid of x.

    Spark deals the groups into many small sets (one shuffle of the sample),
    since calling Python once per group costs more than the group's own work.
    Each group, which holds at most the sample size, is resampled in one
    vectorised step: ``n_boot`` resamples of n points drawn with
    replacement, each refitted by least squares; resamples with constant x
    are dropped.  ``lo`` and ``hi`` are the percentiles of the refitted
    lines at ``grid`` evenly spaced x from the least to the greatest x;
    ``fit`` is the group's own line.  Groups with fewer than ``min_points``
    points or constant x give no rows.  The draws are seeded by ``seed`` and
    the group key, so the band is repeatable whatever the partitioning.
    Resampling is a per-group simulation with no relational form, which is
    why it runs as a grouped pandas function; everything around it stays in
    Spark.
    """
    by = list(by)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in points.select(*by).schema.fields) + ", " + BAND_SCHEMA
    pts = points.select(*by, F.col(x).cast("double").alias("x"),
                        F.col(y).cast("double").alias("y"))
    # Resampling costs far more than its small input suggests, so adaptive
    # execution would coalesce the sets into a few tasks; a fixed count of
    # hash partitions keeps them spread over the cluster and is the clustering
    # the grouped function needs.  A set's keys are null in the same columns, so
    # that pandas keeps the type of the others.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = [F.pmod(F.xxhash64(*by), F.lit(16 * parts)), *[F.col(c).isNull() for c in by]]
    spread = pts.withColumn("_set", F.concat_ws(" ", *[s.cast("string") for s in sets])).repartition(parts, "_set")
    return spread.groupBy("_set").applyInPandas(_bands(by, n_boot, grid, level, seed, min_points), schema)
