"""Business logic, with one package per domain.

In each package, the topic modules contain DataFrame transformations, and ``queries`` exposes them as
``query(spark, data_dir)`` over a directory of tables. Each ``.sql`` file is the reference implementation
of the query with the same name; the tests compare the two.
"""
