"""Column expression helpers.

``utc`` and ``places`` return columns. ``money`` and ``parsing`` return Spark SQL strings, so that the
DataFrame and SQL versions of each transform can share one definition.
"""
