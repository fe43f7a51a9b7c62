"""tablesync: load, copy and keyed-sync of employee-record tables on Spark.

Delimited exports and JSON feeds are parsed into typed tables under three
documented dialects, landing tables are copied and checked, and their rows are
upserted by key into keyed stores and SQL-style targets.  Every operation is a
function over DataFrames, so the work stays distributed and Catalyst plans it.
"""

__version__ = "0.1.0"
