"""reviewlens: Spark-native analytics over app-store reviews of bank apps.

The package turns landed review records into a clean review table, scores
sentiment with a pluggable classifier, tags themes by ordered keyword rules,
builds TF-IDF vocabularies, loads a validated two-table warehouse, and reports
each bank's satisfaction drivers, pain points, rating distribution and trends.

Layout:
  sources/    table readers with declared schemas, CSV, JDBC and warehouse sinks
  functions/  Column-level helpers (white space, parsing, text cleaning, rules)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs; each query is a function of (spark, tables_dir)
  streaming/  Structured Streaming versions of the cleaning and tagging jobs
"""

__version__ = "0.1.0"
