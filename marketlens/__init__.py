"""marketlens: equity market analytics as composable Spark DataFrame operators.

The package loads daily price bars, exchange listings, analyst ratings, institutional
holders and company payloads; replays nightly loads with a high-water-mark rule; cleans a
trailing price window and fits one linear trend per stock; computes moving averages,
returns, momentum and benchmark correlations; screens portfolios; back-tests analyst
ratings with ANOVA and Tukey-Kramer tests; smooths and forecasts many series in parallel.

Sub-packages:

- ``functions``: column expressions (parsing, rounding, growth, grade scores) and the
  numeric tails of the t, F and studentised-range distributions.
- ``sources``: table schemas, readers and writers, feed ingestion and load replay.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: end-to-end jobs and one function per named query.
- ``streaming``: Structured Streaming versions of the nightly load and refit.

``workers`` sends the package to Spark's executors, which need no copy of their own.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
