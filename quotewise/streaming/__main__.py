"""Keep a table up to date from a live feed, until the process is stopped.

    spark-submit --packages <Kafka connector> --py-files quotewise.zip quotewise/streaming/__main__.py \
        trades /data/live/trades --servers broker:9092 --topic trades
    python -m quotewise.streaming quotes /data/live/quotes --records /data/landed --once

The target folder holds the table (`table`), what was set aside with a reason
(`quarantine`) and the stream's progress (`checkpoint`).  A stopped stream goes on
from there when it is started again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quotewise import schemas
from quotewise.sources import feed_source
from quotewise.streaming import ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotewise.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("feed", choices=["trades", "quotes"])
    parser.add_argument("target", help="folder for the table, the quarantine and the stream's progress")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="message brokers, as host:port,host:port")
    source.add_argument("--records", help="folder in which stored broker records arrive as Parquet files")
    parser.add_argument("--topic", help="topic to read from the brokers; the feed's name by default")
    parser.add_argument("--every", default="10 seconds", help="time between batches")
    parser.add_argument("--once", action="store_true", help="stop after what is there now")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quotewise {args.feed}").getOrCreate()
    records = (feed_source.read_topic(spark, args.servers, args.topic or args.feed) if args.servers
               else feed_source.read_record_files(spark, args.records))
    folders = [f"{args.target}/{part}" for part in ("table", "quarantine", "checkpoint")]
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    if args.feed == "trades":
        query = ingest.start_trade_ingest(records, *folders, trigger)
    else:
        query = ingest.start_quote_ingest(records, spark.createDataFrame([], schemas.PRICES), *folders, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
