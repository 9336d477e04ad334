"""Jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

A data folder holds ``weekly_pages``, ``detail_pages``, ``weekly_facts`` and
``quarter_totals`` as Parquet datasets.  Jobs that persist tables write below
the session's shared folder (``spark.checkpoint.dir``) and return what they
read back.
"""
