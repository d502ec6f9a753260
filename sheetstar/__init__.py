"""sheetstar: assessment-ratings analytics on Spark.

The package turns wide, messy ratings sheets and a country-to-continent
lookup into a star schema (two dimensions, one fact table and a dashboard
view), answers the dashboard's aggregate questions over that view, and turns
logged natural-language questions into SQL text in batch or streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function that composes with ``DataFrame.transform``; the jobs in
``sheetstar.plans`` wire them to stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
