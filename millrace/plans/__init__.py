"""Ready-to-run jobs, each taking ``(spark, folder)`` for a folder of input tables."""
