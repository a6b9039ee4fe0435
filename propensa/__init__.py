"""Customer propensity analytics on Spark.

Builds one feature row per customer from a customer master, an income estimate and five dated
balance ledgers; scores adoption, assigns priority tiers and 12-month potential amounts; derives
a proxy label, trains and compares classifiers, and produces segment reports and ranked lists.
"""

__version__ = "0.1.0"
