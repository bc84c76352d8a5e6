"""massmine: mining large tables with Spark DataFrames.

Text counts and ranking, distance joins, k-center / k-means / k-median and
hierarchical clustering, diverse-subset selection, cluster evaluation, and
frequent itemsets with association rules.  Every operator takes and returns
Spark DataFrames and keeps its core work inside Spark jobs.
"""

__version__ = "0.1.0"
