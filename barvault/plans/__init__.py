"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

The operators in :mod:`barvault.operators` and :mod:`barvault.sources` take and
return DataFrames; the functions here wire them to the input tables with the
documented default parameters, and run the ingest jobs against a fresh store
under the session's checkpoint folder.
"""
