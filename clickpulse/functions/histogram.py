"""Quantiles of cumulative bucket histograms.

A histogram is an array of ``struct<le: double, c: double>`` where ``c`` is
the number of observations at or below ``le`` and the last bucket is
``+Inf``. The estimate follows the usual histogram-quantile rule: with
``rank = q * total``, take the first bucket whose count reaches the rank and
interpolate linearly inside it, starting from 0 for the first bucket. A rank
that lands in the ``+Inf`` bucket returns the largest finite bound. An empty
histogram (total 0) has no quantile (NULL). Counts that fall as ``le`` rises
are raised to the largest earlier count first.

The whole computation is a few higher-order array expressions, evaluated
per row on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The consumer's delay bucket bounds in milliseconds, then +Inf.
DELAY_BOUNDS_MS = [10, 50, 100, 250, 500, 1000, 5000]
DELAY_BUCKET_LABELS = ["10", "50", "100", "250", "500", "1000", "5000", "+Inf"]


def le_value(le: Column) -> Column:
    """Numeric bucket bound of an ``le`` label; '+Inf' maps to infinity."""
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def histogram_quantile(q: float, buckets: Column) -> Column:
    """Quantile ``q`` of a sorted cumulative histogram (see module doc).

    One left fold over the buckets carries the running maximum count (the
    monotone fix), the previous bound and count, and the answer once the
    first bucket reaching the rank is met; the expression stays small
    whatever the number of buckets.
    """
    total = F.array_max(F.transform(buckets, lambda x: x["c"]))
    inf = F.lit(float("inf"))
    init = F.struct(
        (F.lit(q) * total).alias("rank"),
        F.lit(None).cast("double").alias("prev_le"),
        F.lit(0.0).alias("prev_c"),
        F.lit(None).cast("double").alias("cmax"),
        F.lit(None).cast("double").alias("result"),
        F.lit(False).alias("found"),
    )

    def step(acc, x):
        c = F.greatest(acc["cmax"], x["c"])
        hit = ~acc["found"] & (c >= acc["rank"])
        lower = F.coalesce(acc["prev_le"], F.lit(0.0))
        inside = lower + (x["le"] - lower) * (acc["rank"] - acc["prev_c"]) / (c - acc["prev_c"])
        answer = F.when(x["le"] == inf, acc["prev_le"]).otherwise(inside)
        return F.struct(
            acc["rank"].alias("rank"),
            x["le"].alias("prev_le"),
            c.alias("prev_c"),
            c.alias("cmax"),
            F.when(hit, answer).otherwise(acc["result"]).alias("result"),
            (acc["found"] | hit).alias("found"),
        )

    folded = F.aggregate(buckets, init, step)
    has_inf = F.element_at(buckets, -1)["le"] == inf
    return F.when((F.size(buckets) > 0) & has_inf & (total > 0), folded["result"])
