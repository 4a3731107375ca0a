"""pricewise: a Spark-native pricing analytics engine for marketplace catalogs.

The package turns raw catalog replies and published listing files into typed
listing tables, derives pricing features, fits MLlib price and demand models
and searches candidate prices for the most profitable one, all as DataFrame
jobs that scale with the catalog.

Sub-packages:

- ``functions``: column expressions (parsing, title cleanup, features, hashing).
- ``sources``: table readers, the paged catalog source, CSV and publish sinks.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs over catalog replies.
"""

__version__ = "0.1.0"
