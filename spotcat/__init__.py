"""Spot price analytics on Spark.

Reads landed AWS and Azure price responses, spec snapshots and on-demand list
prices; validates and normalises them into typed tables; loads them
incrementally (batch or Structured Streaming); builds a deduplicated,
quality-checked cross-provider price catalog; and reports what spot capacity
saves against list prices.

Layout:
    functions/  column expressions (parsing, labels, text rules)
    sources/    table readers, landing writers, warehouse and JDBC sinks
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end jobs and named queries over a folder of tables
    streaming/  Structured Streaming versions of ingest and live reports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
