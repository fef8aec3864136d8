"""quarry: survey, rating, basket and text jobs on Spark DataFrames.

Grouped survey statistics and partition-skew reports, neighbourhood and
factor-model recommenders with error metrics, level-wise and two-pass
frequent-itemset mining, and TF-IDF document clustering. Every operator takes
and returns DataFrames and runs on the executors; only scalars and model-sized
results ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
