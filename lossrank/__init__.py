"""lossrank: rank loan accounts by expected loss on Apache Spark.

Expected loss = probability of default (PD) x loss given default (LGD) x
exposure at default (EAD).  The library labels resolved loans, splits them by
listing time, fits and optionally calibrates a logistic PD model with MLlib,
estimates a portfolio LGD, scores held-out or open loans and reports the K
accounts a capacity-limited collections team should contact first, together
with decision metrics (loss, capture and lift at K) and model-quality metrics.

Every step is a DataFrame transformation or an MLlib stage, so the work runs
on the executors; only small, bounded results (counts, fill values,
vocabularies, coefficients, the top K rows) reach the Spark driver.
"""

from lossrank.config import RankConfig

__all__ = ["RankConfig"]
