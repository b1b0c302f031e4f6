"""Jobs: the operators composed over an extract folder or a warehouse.

Each job function takes ``(spark, folder)`` where ``folder`` holds the source
extracts, and returns a DataFrame; parameters default to the 2018 reporting
year.  Next to a job sits, where one can state what it returns, a SQL
statement for DuckDB over the same raw tables that computes the same result
another way; the tests compare the two.
"""
