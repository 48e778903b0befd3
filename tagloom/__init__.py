"""Scoring, association mining and search publishing for tagged IP addresses on Spark.

The layers, from the bottom up:

- ``functions``: column expressions for addresses, dates, tokens and JSON.
- ``algorithms``: distributed algorithms for pair generation, consecutive-day periods and graphs.
- ``operators`` and ``models``: DataFrame transformations.
- ``sources`` and ``sinks``: validated input tables, restartable outputs and the search index.
- ``jobs`` and ``streaming``: pipelines that run operators and persist their outputs.
- ``plans``: predefined queries over a directory of the standard tables.
"""

__version__ = "0.1.0"
