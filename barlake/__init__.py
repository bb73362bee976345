"""barlake: daily market bars as Spark DataFrame jobs.

Normalizes raw vendor feeds to one bar schema, keeps a Parquet bar store up to
date incrementally, reports data-quality problems per bar file, repairs
duplicate and out-of-order dates, and labels every bar up, down or neither
from its forward log return. Every job is a DataFrame -> DataFrame function
that runs over all tickers at once; only the modules in ``barlake.sources``
and the sinks in ``barlake.plans`` touch paths.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
