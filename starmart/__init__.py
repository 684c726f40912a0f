"""starmart: build, audit and explore a retail star schema on Spark.

The package loads normalised location and product master data and a raw,
dirty sales feed into a star schema (three dimensions and one fact table),
quarantines records it cannot accept, audits and publishes the result, and
answers rollup, drill-down and cross-table questions over it. Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- reading master tables and feed lines, storing the star
* ``functions`` -- column expressions: charset decoding, field parsing, keys
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole jobs over a folder of input tables
* ``streaming`` -- the same load and reports as Structured Streaming queries
"""

__version__ = "0.1.0"
