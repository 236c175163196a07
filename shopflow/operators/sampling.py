"""Random assignment of candidates to the rows of a large table.

Every row of a large table gets one candidate drawn with replacement from a candidate table,
either uniformly (each candidate row equally likely) or by one of three weighted rules, each
"the candidate whose random score wins" with a fresh draw per candidate and row:

* inverse rate: the least ``U * rate`` wins, so a low rate wins more often;
* scaled max: the greatest ``weight * U`` wins; a NULL weight always wins;
* price bias: the least ``U + 0.003 * price`` wins, favouring cheap items.

Scoring every candidate for every row is a cross product.  Instead each candidate's exact
chance of winning is computed once, over the candidates only, and the rows draw from those
chances: candidates get consecutive integer ranges proportional to their chance (a running
total over the cluster), each range is cut into fixed-width buckets, and a row's draw joins the
bucket it falls in and keeps the range that holds it.  The join is an equi-join on the bucket
number; a candidate with a large chance covers many buckets, so no bucket gets hot.

The chances are integrals over the score of the winner, evaluated on a grid whose points are
generated per candidate row (a fixed number of points per candidate), aggregated per grid point
and then per candidate, all on the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.keyed_random import keyed_uniform
from shopflow.operators.ranking import positions
from shopflow.session import checkpoint_dir

WEIGHT_SCALE = float(1 << 40)  # chances become integer weights summing to about 2**40
GRID_POINTS = 2048
COARSE_POINTS = 64
QUADRATURE_NODES = 64
_NEG = -1.0e6  # stands for log(0) in sums of logarithms


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast; one row)."""
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )


def pick_uniform(
    rows: DataFrame,
    row_keys: list[str],
    candidates: DataFrame,
    candidate_order: list[Column],
    seed: int,
    salt: str,
) -> DataFrame:
    """Give every row a uniformly drawn candidate row (all candidate columns are added).

    Candidates are numbered 0..n-1 by ``candidate_order`` (a total order), each row draws
    ``floor(U * n)``, and an equi-join on that number fetches the candidate.  With no
    candidates the candidate columns are NULL."""
    indexed = positions(candidates, candidate_order, name="_pick", start=0)
    n = candidates.agg(F.count(F.lit(1)).alias("_n"))
    drawn = attach_one_row(rows, n).withColumn(
        "_pick", F.floor(keyed_uniform(seed, salt, *row_keys) * F.col("_n")).cast("long")
    )
    return drawn.join(indexed, "_pick", "left").drop("_pick", "_n")


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one by
    ``order`` (total), computed per range partition plus the totals of earlier partitions."""
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ordered.withColumn("_local", F.sum(value).over(within))
    sums = ordered.groupBy("_part").agg(F.sum(value).alias("_psum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_local"))
        .drop("_part", "_local", "_off")
    )


def pick_weighted(
    rows: DataFrame,
    row_keys: list[str],
    candidates: DataFrame,
    weight: str,
    candidate_order: list[Column],
    seed: int,
    salt: str,
) -> DataFrame:
    """Give every row one candidate drawn with chance proportional to the integer column
    ``weight`` (candidates of weight 0 are never drawn)."""
    cands = candidates.where(F.col(weight) > 0)
    cum = running_total(cands, candidate_order, weight, "_hi").withColumn(
        "_lo", F.col("_hi") - F.col(weight)
    )
    # One bucket per candidate: a bucket meets two of them on average, however many there are.
    total = cands.agg(F.sum(weight).cast("long").alias("_total"), F.count(F.lit(1)).alias("_n")).select(
        "_total", F.greatest(F.ceil(F.col("_total") / F.greatest("_n", F.lit(1))), F.lit(1)).cast("long").alias("_width")
    )
    cum = attach_one_row(cum, total.select("_width"))
    spans = cum.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.expr("_lo div _width"), F.expr("(_hi - 1) div _width")
            )
        ),
    ).drop("_width")
    drawn = attach_one_row(rows, total).withColumn(
        "_v", F.floor(keyed_uniform(seed, salt, *row_keys) * F.col("_total")).cast("long")
    ).withColumn("_bucket", F.expr("_v div _width"))
    hit = drawn.join(spans, "_bucket", "left").where(
        F.col("_lo").isNull() | ((F.col("_lo") <= F.col("_v")) & (F.col("_v") < F.col("_hi")))
    )
    return hit.drop("_bucket", "_v", "_lo", "_hi", "_total", "_width")


def _grid_integrals(
    cands: DataFrame,
    key: str,
    start: float,
    stop: float,
    log_survival,
    log_self,
    density,
    points: int = GRID_POINTS,
) -> DataFrame:
    """Integral, per candidate row, of its score density times the chance that every other
    candidate's score does not beat it, on a midpoint grid over [start, stop].

    ``log_survival(x)`` is the log of the chance that the row's candidates do not beat x (a row
    may stand for several equal candidates), ``log_self(x)`` the same for one of them, and
    ``density(x)`` the density of one candidate's score; ``_NEG`` stands for log 0.  Grid
    points are generated per candidate row, summed per point, and summed back per row."""
    h = (stop - start) / points
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_k")
    grid = cands.select("*", k).withColumn("_x", F.lit(start) + (F.col("_k") + 0.5) * F.lit(h))
    logs = grid.withColumn("_ls", log_survival(F.col("_x")))
    total = logs.groupBy("_k").agg(F.sum("_ls").alias("_lg"))
    x = F.col("_x")
    terms = logs.join(F.broadcast(total), "_k").withColumn(
        "_t",
        F.when(
            density(x) > 0,
            density(x) * F.exp(F.greatest(F.col("_lg") - log_self(x), F.lit(-700.0))),
        ).otherwise(F.lit(0.0))
        * F.lit(h),
    )
    return terms.groupBy(key).agg(F.sum("_t").alias("_p"))


def _negligible_after(cands: DataFrame, start: float, stop: float, log_survival) -> float:
    """The first point of a coarse grid over [start, stop] where the chance that no candidate
    has scored yet is below e^-745 (zero in double precision); ``stop`` if there is none."""
    h = (stop - start) / COARSE_POINTS
    k = F.explode(F.sequence(F.lit(1), F.lit(COARSE_POINTS))).alias("_k")
    grid = cands.select("*", k).withColumn("_x", F.lit(start) + F.col("_k") * F.lit(h))
    lg = grid.groupBy("_k").agg(F.sum(log_survival(F.col("_x"))).alias("_lg"))
    first = lg.where(F.col("_lg") < -745.0).agg(F.min("_k")).first()[0]
    return stop if first is None else start + first * h


def _as_weights(chances: DataFrame) -> DataFrame:
    return chances.withColumn("_w", F.round(F.col("chance") * F.lit(WEIGHT_SCALE)).cast("long"))


def inverse_rate_chances(cands: DataFrame, key: str, rate: str) -> DataFrame:
    """Chance that a candidate has the least ``U * rate`` (rates > 0)."""
    stats = cands.agg(
        F.count(F.lit(1)).alias("n"), F.min(rate).alias("rmin"), F.sum(1.0 / F.col(rate)).alias("s1")
    ).first()
    if stats["n"] == 0:
        return cands.select(key, F.lit(1.0).alias("chance")).limit(0)
    # The least score lies below min(rate); the chance that it exceeds x is at most
    # exp(-x * s1), so the integral stops where that bound is negligible.
    stop = min(float(stats["rmin"]), 40.0 / float(stats["s1"]))
    nodes, node_weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    points = [(float(x), float(w)) for x, w in zip((nodes + 1) * stop / 2, node_weights * stop / 2)]
    r = F.col(rate)
    survival = cands.agg(*[F.sum(F.log1p(F.lit(-x) / r)).alias(f"s{i}") for i, (x, _) in enumerate(points)]).first()
    # Each candidate integrates its density times the chance that all others score higher.
    grid = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(w).alias("w"), F.lit(s).alias("s")) for (x, w), s in zip(points, survival)])
    total = F.aggregate(grid, F.lit(0.0), lambda acc, p: acc + p["w"] * F.exp(p["s"] - F.log1p(-p["x"] / r)))
    return cands.select(key, (total / r).alias("chance"))


def price_bias_chances(cands: DataFrame, key: str, price: str, bias: float = 0.003) -> DataFrame:
    """Chance that a candidate has the least ``U + bias * price``; equal prices get equal
    chances.  Integrated once per distinct price, with the number of candidates sharing it."""
    prices = cands.groupBy(price).agg(F.count(F.lit(1)).alias("_m"))
    lo = prices.agg(F.min(price).alias("p")).first()["p"]
    if lo is None:
        return cands.select(key, F.lit(1.0).alias("chance")).limit(0)
    start = bias * float(lo)
    c = F.col(price).cast("double") * F.lit(bias)

    def y(x: Column) -> Column:
        return F.least(F.greatest(x - c, F.lit(0.0)), F.lit(1.0))

    def log_one(x: Column) -> Column:
        return F.when(y(x) < 1.0, F.log1p(-y(x))).otherwise(F.lit(_NEG))

    def log_all(x: Column) -> Column:
        return log_one(x) * F.col("_m").cast("double")

    def density(x: Column) -> Column:
        return F.when((x >= c) & (x < c + 1.0), F.lit(1.0)).otherwise(F.lit(0.0))

    # The least score is below start + 1; a coarse pass finds where the chance that it is still
    # higher becomes negligible, and the fine grid covers only the range up to there.
    stop = _negligible_after(prices.select(price, "_m"), start, start + 1.0, log_all)
    per_price = _grid_integrals(
        prices.select(price, "_m"), price, start, stop, log_all, log_one, density
    ).join(prices, price)
    norm = per_price.agg(F.sum(F.col("_p") * F.col("_m")).alias("_sum"))
    out = cands.select(key, price).join(per_price.select(price, "_p"), price)
    return attach_one_row(out, norm).select(key, F.try_divide(F.col("_p"), F.col("_sum")).alias("chance"))


def scaled_max_chances(cands: DataFrame, key: str, weight: str) -> DataFrame:
    """Chance that a candidate has the greatest ``weight * U``.

    With positive weights sorted descending, w(n+1) = 0, candidate i wins with chance
    sum over k >= i of (w_k^k - w_(k+1)^k) / (k * prod_(j<=k) w_j), computed in log space.  A
    NULL weight always wins (shared evenly if several are NULL); zero weights never win unless
    every weight is zero, when all are equally likely.  The candidates here form a dimension
    (cities), so the sorted windows below run over that small table."""
    nulls = cands.where(F.col(weight).isNull())
    n_null = nulls.count()
    if n_null:
        return cands.select(
            key, F.when(F.col(weight).isNull(), F.lit(1.0 / n_null)).otherwise(0.0).alias("chance")
        )
    pos = cands.where(F.col(weight) > 0)
    if pos.limit(1).count() == 0:
        n = cands.count()
        return cands.select(key, F.lit(1.0 / max(n, 1)).alias("chance"))
    w = F.col(weight).cast("double")
    order = Window.orderBy(F.desc("_w"), F.asc(key))
    s = pos.select(key, w.alias("_w")).withColumn("_k", F.row_number().over(order))
    s = s.withColumn("_next", F.coalesce(F.lead("_w").over(Window.orderBy("_k")), F.lit(0.0)))
    s = s.withColumn(
        "_logprefix", F.sum(F.log("_w")).over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, 0))
    )
    term = (
        F.exp(F.col("_k") * F.log("_w") - F.col("_logprefix"))
        * (1.0 - F.pow(F.col("_next") / F.col("_w"), F.col("_k")))
        / F.col("_k")
    )
    s = s.withColumn("_term", term)
    s = s.withColumn(
        "chance",
        F.sum("_term").over(Window.orderBy("_k").rowsBetween(0, Window.unboundedFollowing)),
    )
    chosen = s.select(key, "chance")
    return cands.select(key).join(chosen, key, "left").select(
        key, F.coalesce("chance", F.lit(0.0)).alias("chance")
    )


def pick_by_chance(
    rows: DataFrame,
    row_keys: list[str],
    chances: DataFrame,
    key: str,
    seed: int,
    salt: str,
) -> DataFrame:
    """Draw one candidate ``key`` per row from a table of (key, chance)."""
    # The chances are costly integrals, and the draw reads them several times.
    checkpoint_dir(rows.sparkSession)
    weights = _as_weights(chances).select(key, "_w").checkpoint(eager=True)
    return pick_weighted(rows, row_keys, weights, "_w", [F.asc(key)], seed, salt).drop("_w")


def expected_standard_error(p: float, n: int) -> float:
    """Standard error of a frequency with chance ``p`` over ``n`` independent draws."""
    return math.sqrt(max(p * (1 - p), 0.0) / max(n, 1))
