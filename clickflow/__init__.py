"""clickflow: e-commerce clickstream, ad-click and log analytics as Spark DataFrame jobs.

Batch reports (category rankings, page conversion, dwell time, word counts, traffic totals,
small-file packing) and Structured Streaming jobs (running ad totals, regional top ads,
click trend, self-updating blacklist) are written as plain DataFrame transforms, so Catalyst
plans them and the same code runs on a laptop or a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
