"""Every job and report, exposed as a function of a SparkSession and a folder of input tables.

Queries that write data use their own scratch lake and return the result read back from it.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""
