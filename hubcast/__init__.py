"""hubcast: Spark DataFrame jobs for collaborative epidemic forecasting hubs.

The package turns weekly surveillance feeds into versioned truth tables,
validates forecast and scenario submissions in bulk, builds bootstrap
baselines and quantile ensembles, scores models by weighted interval score
and tracks pending repository changes.  Every operator is a function from
DataFrames to a DataFrame, so they chain with ``DataFrame.transform`` and
Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
