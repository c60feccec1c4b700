"""DataFrame operators: each takes DataFrames and returns a DataFrame.

Only the jobs in ``orderlens.streaming`` and ``orderlens.plans`` touch storage.
"""
