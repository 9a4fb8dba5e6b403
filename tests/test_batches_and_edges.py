"""Results that must not depend on batches, and edge cases with values worked out by hand."""

import datetime as dt
import json
import random
from fractions import Fraction

import pytest

from quotewise import schemas
from quotewise.operators import series, tradefile
from quotewise.plans import rollup_jobs

RECORD = "value binary, partition int, offset long, topic string"


def trade(trade_id, minute, volume):
    return {"trdMatchID": trade_id, "symbol": "XBTUSDT", "foreignNotional": volume, "timestamp": f"2024-01-02T0{minute}:00:00.000Z"}


def records(spark, *messages):
    return spark.createDataFrame([(bytearray(m if isinstance(m, bytes) else json.dumps(m).encode()), 0, i, "trades")
                                  for i, m in messages], RECORD)


def test_padded_cells_load(spark):
    row = [("t1\t", " XBTUSDT", "12.5\t", "\t2024-01-02 03:04:05 ")]
    found = tradefile.accepted(tradefile.check_rows(spark.createDataFrame(row, schemas.TRADE_CSV))).head()
    assert (found.trade_id, found.symbol, found.trade_volume) == ("t1", "XBTUSDT", 12.5)


def test_rerun_without_trades_clears_the_hour(spark, tmp_path):
    def stored(rows):
        spark.createDataFrame(rows, schemas.TRADES).write.mode("overwrite").parquet(f"{tmp_path}/historical_trades.parquet")
        return rollup_jobs.hourly_rollup_job(spark, str(tmp_path), "2024-01-02T05:00:00", f"{tmp_path}/rollup").count()

    assert stored([("t", "XBTUSDT", 1.0, dt.datetime(2024, 1, 2, 4, 30))]) == 1
    assert stored([]) == 0


def test_concentration_is_exact(spark):
    def trades(*volumes):
        return spark.createDataFrame([(str(i), "XBTUSDT", v, dt.datetime(2024, 1, 2)) for i, v in enumerate(volumes)], schemas.TRADES)

    assert series.pareto_cutoff(trades(0.9876546, 0.24691356)).head().pareto_idx == 0
    assert [r.y for r in series.lorenz_curve(trades(*[1e-11] * 4)).orderBy("i").collect()] == [0.25, 0.5, 0.75, 1.0]
    rng = random.Random(3)
    volumes = [rng.lognormvariate(5, 3) for _ in range(200)]
    assert series.pareto_curve(trades(*volumes)).orderBy("idx").collect()[-1].cum_share == 1.0
    assert series.lorenz_curve(trades(*volumes)).orderBy("i").collect()[-1].y == 1.0


@pytest.mark.parametrize("volumes", [
    [1e15, 1e-17, 8.022650611681835e-05], [1e-17, 3e-17], [1e200, 1e-200, 7.0, 0.1, 0.0], [0.0, 0.0], [5e-324], [4.0, 1.0],
    [float("nan"), 2.0, 6.0], [0.1] * 30 + [1e22]])
def test_concentration_of_any_doubles_equals_fractions(spark, volumes):
    trades = spark.createDataFrame([(str(i), "XBTUSDT", v, dt.datetime(2024, 1, 2)) for i, v in enumerate(volumes)], schemas.TRADES)
    sizes = [Fraction(v if v == v else 0) for v in volumes]
    total = sum(sizes)
    largest = sorted(sizes, reverse=True)
    if volumes[0] != volumes[0]:  # NaN sorts as the largest double
        largest = [Fraction(0), *largest[:-1]]

    def shares(ordered):
        return [float(sum(ordered[:i + 1]) / total) if total else -1 for i in range(len(ordered))]

    assert [-1 if r.cum_share is None else r.cum_share for r in series.pareto_curve(trades).orderBy("idx").collect()] == pytest.approx(shares(largest), rel=1e-15)
    assert [-1 if r.y is None else r.y for r in series.lorenz_curve(trades).orderBy("i").collect()] == pytest.approx(shares(largest[::-1]), rel=1e-15)
    above = [i for i in range(len(largest)) if sum(largest[:i + 1]) > total * Fraction("0.8")]
    assert series.pareto_cutoff(trades).head().pareto_idx == (above[0] if above else None)
