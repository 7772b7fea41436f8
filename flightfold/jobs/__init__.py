"""Batch jobs. Each updates a warehouse in a single commit and is safe to rerun.

Functions named as verbs take a ``Warehouse`` and modify it. Those that take ``(spark, location)``
run the same job on a trial branch of the tables at ``location`` and return the rows it produced.
"""
