"""tablegrow: grow tables on Spark.

Generate numeric series, number rows without gaps across a cluster, clone rows
under fresh sequential keys, reset chosen columns to their initial values and
append the result to the table they came from.  Everything is expressed with
DataFrame and Spark SQL operations so that Catalyst plans the work and the
executors do it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
