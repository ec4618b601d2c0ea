"""dockflow: fulfillment-center analytics on Spark DataFrames.

Raw order, customer, employee, stock and scan feeds are validated,
merged incrementally, versioned as type-2 dimensions, traced from pick
to ship, checked for operational anomalies and summarised as KPIs.
Every operator is a function from DataFrames to a DataFrame; the jobs
in ``dockflow.plans`` wire them to a folder of feeds.
"""

__version__ = "0.1.0"
