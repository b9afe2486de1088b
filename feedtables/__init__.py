"""feedtables: turn nested, paged API extracts into typed, keyed tables with Spark.

Sub-packages:

* ``sources``   - readers: extract tables, CSV landings, paged and asynchronous APIs.
* ``operators`` - DataFrame operators: latest-per-key, merges, conforming, nesting, joins, graphs, sinks.
* ``functions`` - column expressions: list lookups, commission split, clocks, labels, keys.
* ``plans``     - the sales, ads and social tables and the reports built on them.
* ``streaming`` - Structured Streaming jobs that keep the keyed tables current.
"""

__version__ = "0.1.0"
