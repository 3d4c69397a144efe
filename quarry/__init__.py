"""quarry: search-log, word-count, versioned-cell and keyed-snapshot jobs on Spark.

The package is organised by layer:

- ``quarry.functions``: Column expressions (tokenizers, strict integer parsing,
  time-string pieces, byte escaping) shared by batch and streaming code.
- ``quarry.sources``: readers and writers (tables, text folders, delimited logs,
  external tables, pair-text and chart sinks, file listings).
- ``quarry.operators``: DataFrame-to-DataFrame operators (search-log reports,
  word counts, cell visibility, snapshots, JSON flattening, sketches).
- ``quarry.plans``: whole jobs taking ``(spark, base_dir)``, reading the stored
  tables and returning a DataFrame.
- ``quarry.streaming``: Structured Streaming jobs with checkpointed state.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
