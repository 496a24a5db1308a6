"""Request-for-quote enrichment and trade analytics on Spark.

Every public function takes and returns Spark DataFrames.  The heavy work —
parsing, rolling up, range sums over reporting periods, joins back to the
requests — is expressed with the DataFrame API so that Catalyst plans it and
the cluster runs it; nothing is collected to the driver.
"""

__version__ = "0.1.0"
