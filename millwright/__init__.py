"""Factory operations analytics on Spark.

Cleans four manually maintained factory logs (machine health, production output, maintenance work orders and quality
defects) into typed reporting tables, and builds audits, reports, dashboards and models on them.
"""

__version__ = "0.1.0"
