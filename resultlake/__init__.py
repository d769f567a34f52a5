"""resultlake: a Spark warehouse for published CPU benchmark results.

Raw result catalogs (CSV dumps with HTML download anchors) and downloaded HTML
result reports are turned into clean operational tables, warehouse facts and
dimensions, workload tags and wide analytical datasets.  Every step is a
DataFrame transformation, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.3.0"
