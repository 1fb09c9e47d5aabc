"""The jobs and datasets of the warehouse, one package per stage.

Each package has a `queries` module whose functions take a session and a data folder. The other
modules work on DataFrames, a `Star` or a `Draft`. The `.sql` files beside them define the results
a second time, in DuckDB's dialect, and the tests compare the two.
"""
