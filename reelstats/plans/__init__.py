"""Named analyses over a folder of line tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet
line tables ``rating_lines``, ``movie_lines``, ``user_lines``, ``text_lines``
and ``pair_lines``, and returns the result as a DataFrame.
"""
