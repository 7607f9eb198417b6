"""tarn: batch analytics on Spark DataFrames.

Four workloads share this package:

* link ranking: raw page dumps become a link graph that is ranked with PageRank;
* sparse linear algebra: text cells become matrices that are multiplied;
* keyed joins: salary and batting files become a pay-per-home-run table;
* wide observation tables: positional CSV records are profiled, encoded,
  clustered, modelled, validated and scored with Spark ML.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job; the plans in ``tarn.plans`` wire operators into end-to-end jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
