"""Predefined jobs that run on a data directory.

Every job is a function ``job(spark, data_dir, **options)`` that returns a DataFrame. Jobs that
persist output take a ``namespace``; without one they use a new scratch namespace in the
cluster's shared directory. If a job can be expressed in plain SQL, the equivalent statement is
stored next to it as ``<job>.sql``; see :mod:`searchtide.plans.statements`.
"""
