"""Distribution statistics of trade volume and of the gaps between trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators import distributions, series
from quotewise.operators.trades import dedupe_trades
from quotewise.sources import tables

DISTINCT_TRADES = "(SELECT DISTINCT ON (trade_id) * FROM historical_trades)"
APPROX_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_trades(tables.trades(spark, tables_dir))


def _gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.interarrival_times(_distinct(spark, tables_dir)).where(
        F.col("time_diff").isNotNull())


def volume_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of trade volume, empty bins kept."""
    return distributions.histogram(_distinct(spark, tables_dir), "trade_volume", bins)


def _histogram_sql(values: str) -> str:
    return f"""
WITH v AS ({values}),
s AS (SELECT count(*) AS n,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(floor((x - lo) / ((hi - lo) / 50)), 49)::INTEGER AS bin, count(*) AS c FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * ((hi - lo) / 50) AS bin_start, lo + (g.bin + 1) * ((hi - lo) / 50) AS bin_end,
       coalesce(c, 0)::BIGINT AS count
FROM s CROSS JOIN (SELECT range AS bin FROM range(50)) g LEFT JOIN b ON b.bin = g.bin
WHERE s.n > 0
"""


VOLUME_HISTOGRAM_SQL = _histogram_sql(f"SELECT trade_volume AS x FROM {DISTINCT_TRADES}")

GAPS = f"""SELECT x FROM (
  SELECT (epoch_us(currenttimestamp) - lag(epoch_us(currenttimestamp)) OVER (ORDER BY currenttimestamp, trade_id)) / 1000000.0 AS x
  FROM {DISTINCT_TRADES}) WHERE x IS NOT NULL"""


def interarrival_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Histogram of the seconds between consecutive trades."""
    return distributions.histogram(_gaps(spark, tables_dir), "time_diff", bins)


INTERARRIVAL_HISTOGRAM_SQL = _histogram_sql(GAPS)


def _density_sql(values: str) -> str:
    return f"""
WITH v AS ({values}),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT g.k AS point, CASE WHEN g.k = 199 THEN hi ELSE lo + g.k * ((hi - lo) / 199) END AS px,
             sd * pow(n, -0.2) AS h, n, lo, hi
      FROM s CROSS JOIN (SELECT range AS k FROM range(200)) g WHERE n >= 2 AND sd > 0),
d AS (SELECT point, px, n, lo, hi,
             sum(exp(-(((px - v.x) / h) * ((px - v.x) / h)) / 2)) / (n * h * sqrt(2 * pi())) AS density
      FROM p CROSS JOIN v GROUP BY point, px, n, h, lo, hi)
SELECT point::INTEGER AS point, px AS x, density, density * n * (hi - lo) / 50 AS scaled FROM d
"""


def volume_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of trade volume on a 200-point grid."""
    return distributions.kernel_density(_distinct(spark, tables_dir), "trade_volume")


VOLUME_DENSITY_SQL = _density_sql(f"SELECT trade_volume AS x FROM {DISTINCT_TRADES}")


def interarrival_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the seconds between consecutive trades."""
    return distributions.kernel_density(_gaps(spark, tables_dir), "time_diff")


INTERARRIVAL_DENSITY_SQL = _density_sql(GAPS)


def box_stats(spark: SparkSession, tables_dir: str, whisker: float = 1.5) -> DataFrame:
    """Per symbol quartiles, whiskers and outlier count of trade volume."""
    return distributions.box_stats(_distinct(spark, tables_dir), whisker)


FENCES_CTE = f"""
t AS {DISTINCT_TRADES},
q AS (SELECT symbol, quantile_cont(trade_volume, 0.25) AS q1, quantile_cont(trade_volume, 0.5) AS median,
             quantile_cont(trade_volume, 0.75) AS q3 FROM t GROUP BY symbol),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)"""

BOX_STATS_SQL = f"""
WITH {FENCES_CTE}
SELECT f.symbol, q1, median, q3,
       min(trade_volume) FILTER (WHERE trade_volume >= lf) AS lower_whisker,
       max(trade_volume) FILTER (WHERE trade_volume <= uf) AS upper_whisker,
       count(*) FILTER (WHERE trade_volume < lf OR trade_volume > uf)::BIGINT AS n_outliers
FROM f JOIN t USING (symbol) GROUP BY f.symbol, q1, median, q3
"""


def volume_outliers(spark: SparkSession, tables_dir: str, whisker: float = 1.5) -> DataFrame:
    """Trades strictly outside their symbol's box-plot fences."""
    return distributions.volume_outliers(_distinct(spark, tables_dir), whisker)


VOLUME_OUTLIERS_SQL = f"""
WITH {FENCES_CTE}
SELECT trade_id, t.symbol, trade_volume, currenttimestamp,
       CASE WHEN trade_volume < lf THEN 'low' ELSE 'high' END AS side
FROM t JOIN f USING (symbol) WHERE trade_volume < lf OR trade_volume > uf
"""


def describe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of trade volume and trade time."""
    return distributions.describe(_distinct(spark, tables_dir))


DESCRIBE_TRADES_SQL = f"""
WITH t AS {DISTINCT_TRADES},
s AS (SELECT count(*) AS n, avg(trade_volume) AS mean, stddev_samp(trade_volume) AS sd,
             min(trade_volume) AS mn, max(trade_volume) AS mx,
             quantile_cont(trade_volume, 0.25) AS p25, quantile_cont(trade_volume, 0.5) AS p50,
             quantile_cont(trade_volume, 0.75) AS p75,
             make_timestamptz(floor(avg(epoch_us(currenttimestamp)))::BIGINT) AS tmean,
             make_timestamptz(floor(quantile_cont(epoch_us(currenttimestamp), 0.25))::BIGINT) AS t25,
             make_timestamptz(floor(quantile_cont(epoch_us(currenttimestamp), 0.5))::BIGINT) AS t50,
             make_timestamptz(floor(quantile_cont(epoch_us(currenttimestamp), 0.75))::BIGINT) AS t75,
             min(currenttimestamp) AS tmin, max(currenttimestamp) AS tmax FROM t)
SELECT 'count' AS stat, n::DOUBLE AS trade_volume, NULL::TIMESTAMPTZ AS currenttimestamp FROM s
UNION ALL SELECT 'mean', mean, tmean FROM s
UNION ALL SELECT 'std', sd, NULL FROM s
UNION ALL SELECT 'min', mn, tmin FROM s
UNION ALL SELECT '25%', p25, t25 FROM s
UNION ALL SELECT '50%', p50, t50 FROM s
UNION ALL SELECT '75%', p75, t75 FROM s
UNION ALL SELECT 'max', mx, tmax FROM s
"""


def approx_box_stats(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol n and sketch quartiles of volume, within n / accuracy ranks."""
    q = distributions.approx_quantiles(_distinct(spark, tables_dir), (0.25, 0.5, 0.75), accuracy)
    return q.select("symbol", "n", F.col("_qs")[0].alias("q1"), F.col("_qs")[1].alias("median"),
                    F.col("_qs")[2].alias("q3"))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol sketch quantiles of volume at fixed probabilities."""
    q = distributions.approx_quantiles(_distinct(spark, tables_dir), APPROX_PROBABILITIES, accuracy)
    ps = F.array(*[F.lit(p) for p in APPROX_PROBABILITIES])
    return q.select("symbol", F.inline(F.arrays_zip(ps.alias("p"), F.col("_qs").alias("value"))))
