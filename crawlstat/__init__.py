"""crawlstat: monthly web-crawl analytics on Spark.

The package loads staged crawl tables (pages, requests, parsed stylesheets),
repairs and validates them, computes report metrics (histograms, percentiles
and adoption rates) across overlapping page cohorts, joins the crawl to
real-user field data to build a technology cube, and exports the results as
JSON, JSON Lines and CSV documents.

Layout:

* ``functions`` - column-level helpers (typed JSON access, lenses, vitals).
* ``operators`` - DataFrame -> DataFrame building blocks (histograms,
  percentiles, rates, cube stages, analyses, quality checks).
* ``sources`` - readers, partitioned table storage, archive import, exports.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
* ``llm`` - preparing text for training language models.
"""

__version__ = "0.1.0"
