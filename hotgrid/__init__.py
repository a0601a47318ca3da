"""hotgrid: spatial and space-time hot-spot analytics on Spark DataFrames.

Subpackages:

* `functions`: column expressions that parse point, rectangle and trip-line
  text, the space-time `Grid`, and the ST_Contains / ST_Within SQL functions.
* `sources`: typed readers for the Parquet tables and the text files, CSV
  writers, and the shared work folder taken from `spark.checkpoint.dir`.
* `operators`: DataFrame-to-DataFrame building blocks (filters, grid-bucketed
  range and distance joins, cell counts and Getis-Ord scores, zone counts,
  deduplication, sketches, connected components).
* `plans`: end-to-end jobs that read a folder of tables and return a
  DataFrame, each next to brute-force SQL that states its result.
* `streaming`: Structured Streaming jobs over trip lines landing as files.
"""
