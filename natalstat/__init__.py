"""natalstat: monthly maternity-care statistics on Spark.

Providers send record-level maternity submissions every month. The jobs in this
package choose the right version of each record, follow provider mergers, build
pregnancy and birth cohorts, compute clinical and data-quality measures, roll them
up through the organisational hierarchy, apply quality gates and round small
numbers for disclosure control.

Every job is a plain ``DataFrame -> DataFrame`` plan built with the DataFrame API,
so Catalyst prunes columns, pushes month filters to the Parquet scan and picks the
join strategy. Query entry points live in :mod:`natalstat.plans`; each takes
``(spark, source_dir)`` plus optional parameters such as the reporting month.
"""

__version__ = "0.1.0"
