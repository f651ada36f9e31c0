"""Turn tutoring-system transaction logs into machine-learning datasets with Spark.

Subpackages: `functions` (column expressions), `sources` (reading and writing
exports), `operators` (DataFrame -> DataFrame steps), `plans` (the cleaning,
engineering and splitting jobs built from them) and `streaming` (the same work
over a log that keeps growing). `jobs` runs each job over a folder of tables.
"""
