"""slatework: weekly betting-slate analytics on Apache Spark.

Schedules, bookmaker quotes, model probabilities, run manifests and stored
picks are DataFrames; odds and staking math are native column expressions;
pick runs, landings and reports are Spark jobs that grow with the tables.

Layout:

* ``functions``: column expressions (odds math, row rules, time text).
* ``sources``: typed table readers, schedule CSV parsing, the Parquet/CSV store.
* ``operators``: DataFrame-to-DataFrame transforms.
* ``plans``: jobs binding operators to tables, including the pick runs.
* ``streaming``: Structured Streaming jobs over the odds feed.
"""

__version__ = "0.1.0"
