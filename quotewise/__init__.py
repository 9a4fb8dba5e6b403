"""quotewise: market-data analytics on Spark.

Exchange trade and best bid/ask quote data, in batch and as streams:
feed messages become clean trade and price tables, hourly rollups and
the latest price per symbol are maintained, and time-range, top-N,
spread, distribution, time-series and concentration questions are
answered as DataFrame -> DataFrame operators.

Layout
------
functions/   column expressions (time bounds, parsing, formatting, maths)
operators/   DataFrame -> DataFrame building blocks
sources/     table readers and sinks
plans/       named jobs taking (spark, tables_dir) and returning a DataFrame,
             each with the DuckDB SQL that states its result where one exists
streaming/   Structured Streaming pipelines built from the same operators
"""

__version__ = "0.1.0"
