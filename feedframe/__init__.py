"""feedframe: loading and reporting on delivered price files with PySpark.

Subpackages:

* ``sources``: readers for stored tables and for delivered text (delimited
  files as line tables, JSON files as text rows);
* ``sinks``: writers with format checks, save modes and an exact-CSV preset;
* ``operators``: totals, means, sorting with positions, deduplication, named
  transformations and size-checked joins;
* ``functions``: column rules for numbers in text, formats and paths;
* ``plans``: the batch job, feed loads, daily loads and ready-made reports;
* ``streaming``: continuous ingestion that survives restarts.
"""
