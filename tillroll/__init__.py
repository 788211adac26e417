"""tillroll: retail invoice-line analytics on Spark SQL and MLlib.

The library turns raw point-of-sale invoice lines into clean lines, customer
and product features, frequent itemsets and association rules, k-means
customer segments, repurchase predictions and per-segment campaigns.  Every
step is a ``DataFrame -> DataFrame`` operator, so Catalyst plans the work and
the same code runs on a laptop or on a cluster.

Sub-packages:

* ``sources``   - table readers and writers (Parquet, CSV stage tables).
* ``functions`` - column expressions (time parsing, rounding, labels).
* ``operators`` - relational and ML operators grouped by domain.
* ``plans``     - the stage jobs and named reports built from operators.
* ``streaming`` - incremental and streaming maintenance of the tables.
"""

__version__ = "0.1.0"
