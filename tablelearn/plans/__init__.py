"""End-to-end jobs and the named queries built on them.

Every query function takes ``(spark, data_dir)``: it reads the tables of that
folder and returns a DataFrame. Jobs that write files put them under the
session's checkpoint folder (see :mod:`tablelearn.session`).
"""
