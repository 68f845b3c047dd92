"""quarry: Spark jobs for forum comments, page views, weather, web logs, link graphs,
orders, message streams and two small model-training workflows.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so that Catalyst can prune, push down and plan it. Readers and writers
live in :mod:`quarry.sources`, column expressions in :mod:`quarry.functions`, reusable
relational building blocks in :mod:`quarry.operators`, the jobs themselves in
:mod:`quarry.plans` and the streaming jobs in :mod:`quarry.streaming`.
"""

__version__ = "0.1.0"
