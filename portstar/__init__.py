"""portstar: a traveller-arrivals warehouse built on Spark.

The package turns raw border-crossing feeds (arrival records, an airport
register, city demography and state temperatures) into a checked star schema
of one fact table and four dimensions, and answers analytical questions on
it.  Every step is a DataFrame transformation, so Catalyst plans it and the
cluster runs it; nothing passes whole through the driver.

Layout:

* ``sources``   -- fixed feed schemas, readers, writers and staging loads
* ``functions`` -- column expressions (text splitting, dates, numbers)
* ``operators`` -- table-level building blocks (cleaning, joins, keys,
  table loading, data quality)
* ``plans``     -- the arrivals jobs composed from those blocks, and the
  ``jobs`` module with one entry point per job
* ``streaming`` -- incremental versions of the cleaning and loading jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
