"""kibitz: chess game archive analytics on Spark.

Turns raw PGN text into ``games`` and ``plies`` tables, and computes opening,
endgame, position, tricky-position and corpus summary reports from them, plus
data-quality checks, operational views and streaming variants.  Every operator
is a lazy DataFrame transformation or a Column expression.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
