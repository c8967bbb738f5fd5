"""Ready-made jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.

* ``rides``           the 40 trip reports over current trips
* ``ride_analytics``  driver, zone and rider analytics, sequences, promo upkeep
* ``library``         library reports, gap-filled branch trends, cohorts, baskets
* ``bank``            anomalies, device switching, risk ranking, ledgers, volumes
* ``quality``         data-quality findings and row counts
* ``ingest``          loads, quarantines, month rewrites, purges and CSV export
"""
