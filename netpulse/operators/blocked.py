"""Series steps for series too long for one task.

The plain series window puts every row of a series into one task. When one
series may hold a large share of all rows, these variants split it:

- **Positions** come from per-(series, time block) row counts: a running sum
  over the small block table gives each block's first position, and a window
  over (series, block) numbers the rows inside it.
- **Look-back features** (lags, rolling frames, differences) run over groups
  of ``group_rows`` consecutive positions. The last ``h`` rows of each group
  are copied into the next one as a halo, so every row sees the ``h`` rows
  before it; the copies are dropped afterwards.
- **Fills** carry the last non-null value of every group forward across
  groups and back-fill a series' leading gap from its first non-null value,
  both through a table with one row per group.

Every shuffle is keyed by (series, block) or (series, group), so a hot series
spreads over as many tasks as it has blocks. Results equal the plain window
versions exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions import micros_since_epoch, zero_of
from netpulse.operators.series import attach
from netpulse.spec import SeriesSpec

# Time-block id of rows without a time: after every real block.
LAST_BLOCK = 2**62

# Above this many rows in one series, jobs switch to the blocked plan.
SERIES_ROWS_LIMIT = 2_000_000


@dataclass(frozen=True)
class BlockPlan:
    """How a long series is cut: time blocks for numbering, row groups for look-backs."""

    block_seconds: int = 3600
    group_rows: int = 100_000


DEFAULT_PLAN = BlockPlan()


def choose_blocks(df: DataFrame, spec: SeriesSpec, limit: int | None = None) -> "BlockPlan | None":
    """``DEFAULT_PLAN`` when the longest series exceeds ``limit`` rows
    (default ``SERIES_ROWS_LIMIT``), else None.

    One grouped count over the key columns only (partial aggregation, a
    single number reaches the driver).
    """
    limit = SERIES_ROWS_LIMIT if limit is None else limit
    biggest = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_rows")).agg(F.max("_rows")).first()[0]
    return DEFAULT_PLAN if biggest is not None and biggest > limit else None


def sized(df: DataFrame, spec: SeriesSpec) -> SeriesSpec:
    """``spec`` with the block plan that the longest series of ``df`` calls for."""
    return spec.with_blocks(choose_blocks(df, spec))


def lookback(df: DataFrame, spec: SeriesSpec, plan: BlockPlan, h: int, build) -> DataFrame:
    """Add columns that look back at most ``h`` rows, computed per row group with a halo.

    ``build(window)`` returns the new columns given the (series, group) window
    ordered by position; positions are computed here and dropped afterwards.
    """
    rows = with_halo(positions(df, spec, plan, "_i", None), spec, plan, max(h, 1), "_i")
    w = Window.partitionBy(*spec.keys, "_g").orderBy("_i")
    out = rows.select("*", *build(w)).filter(~F.col("_halo"))
    return out.drop("_halo", "_g", "_i")


def positions(df: DataFrame, spec: SeriesSpec, plan: BlockPlan, name: str = "i", count: str | None = "n") -> DataFrame:
    """0-based position in the series' time order (missing times last), and the series' row count."""
    ts = F.col(spec.time_col)
    step = int(plan.block_seconds) * 1_000_000
    block = F.when(ts.isNull(), F.lit(LAST_BLOCK)).otherwise(F.floor(micros_since_epoch(ts) / F.lit(step)).cast("long"))
    keyed = df.withColumn("_blk", block)
    counts = keyed.groupBy(*spec.keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    by_block = Window.partitionBy(*spec.keys).orderBy("_blk")
    offsets = counts.select(
        *spec.keys,
        "_blk",
        F.coalesce(F.sum("_cnt").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*spec.keys)).alias("_n"),
    )
    out = attach(keyed, offsets, list(spec.keys) + ["_blk"], "inner")
    inner = Window.partitionBy(*spec.keys, "_blk").orderBy(*spec.order_cols)
    out = out.withColumn(name, (F.col("_off") + F.row_number().over(inner) - 1).cast("long"))
    if count:
        out = out.withColumnRenamed("_n", count)
    else:
        out = out.drop("_n")
    return out.drop("_blk", "_off")


def _group(plan: BlockPlan, i: str = "i"):
    return F.floor(F.col(i) / F.lit(int(plan.group_rows))).cast("long")


def with_halo(df: DataFrame, spec: SeriesSpec, plan: BlockPlan, h: int, i: str = "i") -> DataFrame:
    """Rows tagged with their group ``_g``, plus copies (``_halo``) of each group's
    last ``h`` rows in the next group.

    The copies come from one ``explode`` over each row's target groups, so the
    input is read once.
    """
    size = max(int(plan.group_rows), h)  # a group holds at least the longest look-back
    g = F.floor(F.col(i) / F.lit(size)).cast("long")
    tail = (F.col(i) % F.lit(size)) >= F.lit(size - h)
    targets = F.when(tail & F.lit(h > 0), F.array(g, g + 1)).otherwise(F.array(g))
    out = df.withColumn("_own", g).withColumn("_g", F.explode(targets))
    return out.withColumn("_halo", F.col("_g") != F.col("_own")).drop("_own")


def lookback_features(
    df: DataFrame, spec: SeriesSpec, plan: BlockPlan, lags: Sequence[int], window_size: int = 10, i: str = "i"
) -> DataFrame:
    """Rolling mean and std, difference and lags of the value column, per row group with a halo.

    Needs the position column ``i``; the result keeps ``_g`` (the row group),
    so later per-group steps reuse the partitioning.
    """
    v = spec.value_col
    h = max([window_size - 1, 1, *lags])
    rows = with_halo(df, spec, plan, h, i)
    w = Window.partitionBy(*spec.keys, "_g").orderBy(i)
    frame = w.rowsBetween(1 - window_size, 0)
    out = rows.select(
        "*",
        F.avg(v).over(frame).alias(f"{v}_ma{window_size}"),
        F.coalesce(F.stddev_samp(v).over(frame), F.lit(0.0)).alias(f"{v}_std{window_size}"),
        F.coalesce(F.col(v) - F.lag(v, 1).over(w), F.lit(0.0)).alias(f"{v}_diff"),
        *[F.lag(v, int(k)).over(w).alias(f"{v}_lag{k}") for k in lags],
    )
    return out.filter(~F.col("_halo")).drop("_halo")


def fill_missing(df: DataFrame, spec: SeriesSpec, plan: BlockPlan, columns: Sequence[str], i: str = "i") -> DataFrame:
    """Forward fill, then backward fill, then 0 (false for booleans), per row group.

    Each group's last non-null value is carried into later groups through a
    table with one row per group; the series' first non-null value fills its
    leading gap.
    """
    rows = df if "_g" in df.columns else df.withColumn("_g", _group(plan, i))
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = [c for c in columns if c in rows.columns]
    w = Window.partitionBy(*spec.keys, "_g").orderBy(i)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = rows.groupBy(*spec.keys, "_g").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(i))).alias(f"_last_{j}") for j, c in enumerate(cols)],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(i))).alias(f"_first_{j}") for j, c in enumerate(cols)],
    )
    by_group = Window.partitionBy(*spec.keys).orderBy("_g")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = groups.select(
        *spec.keys,
        "_g",
        *[F.last(f"_last_{j}", True).over(before).alias(f"_carry_{j}") for j in range(len(cols))],
        *[F.first(f"_first_{j}", True).over(whole).alias(f"_head_{j}") for j in range(len(cols))],
    )
    out = attach(rows, carry, list(spec.keys) + ["_g"], "left")
    exprs = []
    for c in rows.columns:
        if c not in cols:
            exprs.append(F.col(c))
            continue
        j = cols.index(c)
        parts = [F.col(c), F.last(c, True).over(running), F.col(f"_carry_{j}"), F.col(f"_head_{j}")]
        zero = zero_of(types[c])
        if zero is not None:
            parts.append(zero)
        exprs.append(F.coalesce(*parts).alias(c))
    return out.select(*exprs)


#: Series up to this many values are ranked whole; in longer ones only the values near a wanted rank are.
RANKED_WHOLE = 50_000
#: Accuracy of the sketch that tells which values are near.
SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, spec: SeriesSpec, value: str, qs: Sequence[float], ranked_whole: int = RANKED_WHOLE) -> DataFrame:
    """Exact quantiles with linear interpolation, without one buffer per series.

    A sketch brackets the ranks floor(q(m - 1)) and ceil(q(m - 1)) of each
    quantile between two values. Values below a bracket are counted, and the
    distinct values inside it are ranked, so neither outliers nor repeated
    values gather rows in one task. Returns keys and one column ``q<index>``
    per requested quantile (NULL for a series without values).
    """
    keys, n = list(spec.keys), len(qs)
    v = F.col(value).cast("double")
    vals = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    v, slack = F.col("_v"), 5.0 / SKETCH_ACCURACY
    ends = [max(0.0, q - slack) for q in qs] + [min(1.0, q + slack) for q in qs]
    brackets = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.percentile_approx("_v", ends, SKETCH_ACCURACY).alias("_ends")
    )
    short = F.col("_m") <= ranked_whole
    brackets = brackets.select(
        *keys, "_m",
        *[F.when(short, F.col("_lo")).otherwise(F.col("_ends")[j]).alias(f"_from_{j}") for j in range(n)],
        *[F.when(short, F.col("_hi")).otherwise(F.col("_ends")[n + j]).alias(f"_to_{j}") for j in range(n)],
    )
    placed = attach(vals, brackets, keys, "inner")
    below = placed.groupBy(*keys).agg(
        F.first("_m").alias("_m"), F.array(*[F.count_if(v < F.col(f"_from_{j}")) for j in range(n)]).alias("_below")
    )
    inside = F.array(*[F.when((v >= F.col(f"_from_{j}")) & (v <= F.col(f"_to_{j}")), F.lit(j)) for j in range(n)])
    near = placed.select(*keys, "_v", F.explode(F.array_compact(inside)).alias("_j")).groupBy(*keys, "_j", "_v").agg(F.count(F.lit(1)).alias("_c"))
    near = near.withColumn("_upto", F.sum("_c").over(Window.partitionBy(*keys, "_j").orderBy("_v")))
    near = attach(near, below, keys, "inner")
    position = F.lit([float(q) for q in qs])[F.col("_j")] * (F.col("_m") - 1).cast("double")
    last = F.col("_below")[F.col("_j")] + F.col("_upto") - 1
    near = near.select(*keys, "_j", "_v", position.alias("_p"), (last - F.col("_c") + 1).alias("_first"), last.alias("_last"))

    def at(rank: Column) -> Column:
        return F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("_v")))

    found = near.groupBy(*keys, "_j").agg(at(F.floor("_p")).alias("_a"), at(F.ceil("_p")).alias("_b"), F.first("_p").alias("_p"))
    between = F.col("_a") + (F.col("_p") - F.floor("_p")) * (F.col("_b") - F.col("_a"))
    per = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_j") == j, between)).alias(f"q{j}") for j in range(n)])
    return df.select(*keys).distinct().join(per, keys, "left")
