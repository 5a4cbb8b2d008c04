"""Batch jobs and reports, organised by domain.

Most have two entry points: a core function that takes DataFrames or storage locations, and a *report* function
``(spark, data_dir)`` that runs it on the tables in a data directory. Reports that can be expressed in SQL have
a ``.sql`` file of the same name next to the code, and the tests check that both produce the same result.
"""
