"""reelstats: ratings analytics on Spark.

Raw delimited rating, movie and user lines are parsed into typed DataFrames,
bad lines are quarantined with a reason, and the typed tables feed per-movie,
per-genre and demographic rating statistics, word counts and text reports.
Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
