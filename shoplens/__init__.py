"""shoplens: e-commerce event analytics on Apache Spark.

The package turns a product catalog and a log of shopper events into revenue
tables, product KPIs, health and trending scores, behaviour analyses and
revenue forecasts.  Every operator is a plain ``DataFrame -> DataFrame``
function so Catalyst sees one declarative plan; jobs in ``shoplens.plans``
wire operators to storage.
"""

__all__ = ["schemas", "session"]
