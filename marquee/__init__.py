"""marquee: a Spark-native data lake for cinema box-office feeds.

The package lands raw film and ratings files, cleans them into typed tables
and publishes curated KPI tables (return on investment, seasons, directors,
opening-day behaviour) plus data-quality, latest-figure, streaming and
modelling jobs. Every step is a DataFrame function; only the job modules in
``marquee.plans.jobs`` and ``marquee.streaming`` run actions or write.

Subpackages:

* ``functions`` -- column expressions (number and date parsing, labels, keys)
* ``operators`` -- reusable DataFrame operators (cleaning, exact quantiles,
  latest-row selection, segmented lag, top-k per group, connected components)
* ``sources``   -- readers for the landed tables, CSV text parsing, landing
* ``plans``     -- the film KPIs, reports and jobs composed from the above
* ``streaming`` -- Structured Streaming versions of the feed jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
