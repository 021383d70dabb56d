"""Query plans: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<folder>/<table>.parquet``.  Plans are
declarative compositions of the operators; Catalyst prunes columns and pushes
filters to the scans.  Plans that write tables put them in a fresh run folder
under the session's checkpoint folder (see ``eventflow.session``).
"""
