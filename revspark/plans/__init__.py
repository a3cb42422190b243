"""Whole queries and jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.  Jobs that publish tables write
them under the session's output folder (see ``revspark.session``) and return
what they published, read back.
"""
