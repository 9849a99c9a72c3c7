"""tidewater: a Spark-native retail data warehouse.

Raw CRM and ERP extracts (bronze) are cleaned into conformed tables (silver),
published as a star schema of two dimensions and one fact (gold), and checked
by data-quality rules. Every step is a function from DataFrames to a DataFrame
built from Spark's own operators, so the same code runs on a laptop or a
cluster.

Sub-packages:

* ``functions`` - column expressions: code decoding, key matching, date and
  measure repair.
* ``operators`` - DataFrame operators: latest-version selection, validity
  intervals, dense surrogate keys, lookup joins, data-quality checks, profiles.
* ``sources``   - source schemas, bronze readers, parsing of landed CSV lines,
  the table store with staged replacement and the load audit.
* ``plans``     - the silver and gold table builds, the quality report, the
  analytics reports and the layer loads.
* ``streaming`` - exactly-once ingestion of landed files with Structured
  Streaming.
"""

__version__ = "0.1.0"
