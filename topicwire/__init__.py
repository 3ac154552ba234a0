"""Topic analytics on news headlines, built on Spark.

The package turns landed headline feeds into a stored article table, cleans
and lemmatises the text, builds vocabularies and TF-IDF features, fits LDA
topic models per outlet category and produces the report tables behind the
topic charts: daily topic trends per outlet, word clouds, top outlets.

Layout:

* ``functions`` -- ``Column -> Column`` building blocks (text, dates, weights).
* ``operators`` -- ``DataFrame -> DataFrame`` operators built from them.
* ``sources``   -- readers and writers: tables, feeds, stores, CSV exports.
* ``streaming`` -- Structured Streaming ingestion of landed feeds.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
