"""ludica: a Spark-native game catalog pipeline.

The package turns landed app lists and detail responses into a clean, typed
catalog, plans each incremental load, keeps a type 2 history of every app, and
recommends similar games by TF-IDF cosine similarity over genres and tags.

Sub-packages:

- ``functions``: column expressions (payload field parsing, text features,
  change comparison).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, work lists,
  history, similarity).
- ``sources``: table readers and writers (landing zones, staging table,
  versioned history table).
- ``plans``: end-to-end jobs that read a folder of tables and chain operators.
- ``streaming``: Structured Streaming versions of cleaning and history upsert.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
