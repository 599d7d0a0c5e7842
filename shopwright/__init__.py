"""shopwright: a retail warehouse built on Spark DataFrames.

Dirty shop feeds (customers, segment changes, products, orders, order lines,
returns) are cleaned with an explicit quarantine, modelled into a star schema
with a type-2 customer dimension, loaded day by day into a partitioned sales
fact, summarised into a monthly mart, checked by a quality gate and reported on.

Sub-packages:

* ``functions``  column expressions (text, numbers, dates, money)
* ``operators``  reusable DataFrame operators (validation, joins, SCD2, keys)
* ``sources``    feed readers and the warehouse table store
* ``plans``      the retail jobs and reports composed from the operators
* ``streaming``  Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
