"""Whole jobs.  Each public job takes ``(spark, tables_dir, **parameters)``, reads the
service's tables from ``tables_dir`` and returns a DataFrame; parameters default to
the standard evaluation setup.  Module-level ``*_SQL`` constants state what a
job returns as SQL over the same tables, for checking against another engine.
"""
