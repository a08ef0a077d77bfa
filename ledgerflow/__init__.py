"""ledgerflow: general-ledger journal classification and finance rules on Spark.

The package is organised by what the code does:

* ``sources``   – declared table schemas and readers (Parquet tables, landed CSV
                  records, JSON request bodies).
* ``functions`` – column expressions (amount parsing, text cleaning, code
                  parsing) that stay inside Spark's generated code.
* ``operators`` – DataFrame -> DataFrame building blocks (mapping lookups,
                  configuration resolution, tf-idf, naive Bayes, net-off,
                  overwrite rules, keyed merges, versioned tables).
* ``plans``     – end-to-end jobs that read the tables of a data folder and
                  return (or write) result tables.
* ``streaming`` – Structured Streaming jobs with checkpointed, idempotent
                  keyed upserts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
