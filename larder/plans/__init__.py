"""Warehouse jobs and reports assembled from the operators.

Each module holds DataFrame-level functions (DataFrames in, DataFrame out)
and entry points of the form ``name(spark, folder, ...)`` that read a catalog
folder of input tables and return the result as a DataFrame.
"""
