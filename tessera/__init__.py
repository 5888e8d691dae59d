"""tessera: Spark-native analytics jobs for rental delays, car pricing, store
sales, survey statistics, message classification, ride-pickup clustering and
trip planning.

Every job is a function from DataFrames (or a table folder) to a DataFrame;
the heavy lifting runs as Spark joins, aggregates, windows and ML stages.
"""

__version__ = "0.1.0"
