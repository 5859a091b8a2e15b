"""tablelearn: supervised learning on tables, written as Spark DataFrame jobs.

The package takes raw, incomplete tables through typed ingestion, outlier
filtering, imputation, categorical encoding and feature assembly, then trains,
tunes, evaluates, saves and applies regression and classification models as
MLlib pipelines.

Layout:
  sources/    readers and writers: Parquet tables, CSV with declared schemas,
              the raw sale feed, model persistence
  functions/  column expressions: repeatable hash buckets, distributed row
              numbering, numeric helpers
  operators/  DataFrame-to-DataFrame steps and pipeline stages: cleaning,
              imputation, splitting, profiling, feature encoding, metrics
  plans/      end-to-end jobs (house prices, digit images, the sale feed) and
              the named queries built on them
  streaming/  continuous scoring of arriving rows with a saved model
"""

__version__ = "0.1.0"
