"""Late trades, corrections of the rollup, and delivery figures, with values worked out by hand."""

import datetime as dt
import json

from quotewise import schemas
from quotewise.operators import delivery


def message(offset, minute, partition=0, value=None, at="2024-01-05T10:00:00.000Z"):
    """A made-up record, with one element unless another value is given."""
    value = value if value is not None else json.dumps({"action": "insert", "data": [{"timestamp": at}]})
    return None, value.encode(), "trades", partition, offset, dt.datetime(2024, 1, 5, 10, minute), 0


def test_delivery_figures(spark, monkeypatch):
    monkeypatch.setattr(delivery, "OFFSET_BITS", 3)
    rows = [message(5, 1), message(6, 3), message(9, 2, value="junk"), message(40, 4, value='{"action": null, "data": [1]}'),
            message(3, 0, 1, at="2024-01-05T10:00:30.000Z"), message(4, 5, 1), message(5, 6, 1, value='{"action": "insert", "data": []}')]
    found = delivery.delivery_report(spark.createDataFrame(rows, schemas.FEED_RECORD).repartition(3)).collect()
    # Offsets 7, 8 and 10 to 39 are lost; three messages are equal; two elements took 60 and -30 seconds.
    assert [tuple(r) for r in found] == [("trades", dt.date(2024, 1, 5), 7, 1, 2, 32, -30.0, 60.0)]
