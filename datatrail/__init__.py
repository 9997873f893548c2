"""datatrail: how open-government data is used in open-source code, on Spark.

The package loads open-data catalog metadata, validates and deduplicates it,
finds catalog resource URLs in source code, links every resource, dataset and
publishing organization to the repositories that use it, connects those
repositories to registry packages, and analyses the resulting usage graph.

Layout:

* ``sources``   – readers and writers: input tables, landed catalog pages,
  code-search hits, layer tables, snapshots and file exports.
* ``functions`` – reusable column expressions (validity, format tests, URL
  hosts, package-name normalisation, manifest parsing).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks.
* ``plans``     – end-to-end jobs over a folder of input tables; every public
  job takes ``(spark, base_dir)`` and returns a DataFrame.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
