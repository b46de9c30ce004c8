"""Every view, report and job, exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables (see ``sources.tables``) and is read-only: jobs write to a
scratch folder and return the data stored there. Each ``*_sql`` module defines the expected results
of its companion module in DuckDB SQL, for the tests to compare against.
"""
