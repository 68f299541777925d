"""quarry: DataFrame operators and jobs for cleaning, profiling, describing and reporting on
business tables, built on Spark's DataFrame, SQL and Structured Streaming APIs."""

__version__ = "0.1.0"
