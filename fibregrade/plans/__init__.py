"""Report and job entry points.

Each plan takes a SparkSession and a source directory and returns a DataFrame. Plans only wire
source tables to operators and jobs. Where the result can be expressed in SQL, an adjacent
`<NAME>_SQL` constant holds a simple DuckDB reference query for the default dates. The tests
validate each plan against its reference query.
"""
