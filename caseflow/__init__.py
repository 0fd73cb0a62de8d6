"""caseflow: Spark jobs for safehouse case management, donor and outreach analytics.

Every operator is a plain function from DataFrames to DataFrames, and every job
is a function of ``(spark, root)`` that reads the Parquet tables under ``root``
and returns a lazy DataFrame. Nothing is collected to the driver except tiny,
bounded results (model summaries, one-row statistics).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
