"""socialframe: social-network analytics on Spark DataFrames.

Member profiles, the friendship graph and the page-access log are plain
DataFrames; every analysis is a function that takes DataFrames and returns a
DataFrame, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
