"""The analyses: each takes DataFrames and returns a DataFrame.

Modules group them by subject: members, activity (page accesses), friends
(the friendship graph), quality checks, reports and ingestion of raw files.
Beside each analysis that SQL can state stands a DuckDB SQL text of the same
result, used by the tests.
"""
