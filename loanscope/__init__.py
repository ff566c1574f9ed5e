"""loanscope: loan-portfolio analytics on Apache Spark.

The package turns a bank's loan book (loan and payment extracts plus their
dimensions) into default flags, loan economics, risk grades and segments,
clusterings with their quality metrics, and portfolio reports.  Every
operator is a function from DataFrames to DataFrames, so Catalyst plans the
whole job and the work runs on executors.

Layout:
  sources/    reading and writing tables (Parquet, CSV, JDBC, versioned publish)
  functions/  column expressions and fixed value lists shared by operators
  operators/  the DataFrame operators themselves
  plans/      named queries and end-to-end jobs over a warehouse folder
  streaming/  Structured Streaming jobs over arriving extracts
"""

__version__ = "0.1.0"
