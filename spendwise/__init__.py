"""spendwise: card-payment spend analytics on Apache Spark.

Raw purchase, cardholder, card and merchant-category inputs are cleaned into
typed tables, summarised into marts, and checked for quality, all as
DataFrame plans that Catalyst optimises and Spark distributes.

Subpackages:

* ``functions`` - column expressions (money, calendar, bands, text).
* ``sources`` - readers with declared schemas, the category document parser,
  the landing-file CSV parser and Parquet sinks.
* ``operators`` - ``DataFrame -> DataFrame`` steps: cleaning, marts,
  data-quality reports, windows, sketches and graph grouping.
* ``plans`` - jobs that own their I/O: clean layer, marts, full refresh,
  incremental load, compaction, quarantine.
* ``streaming`` - Structured Streaming versions of the cleaning and daily
  spend jobs and a card velocity alert stream.
* ``reports`` - one function per named query taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
