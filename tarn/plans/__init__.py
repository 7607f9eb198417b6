"""End-to-end jobs and the named queries built on the operators.

Every query function takes ``(spark, data_dir)``: the folder holding the input
tables as ``<name>.parquet``.  Side outputs (text files, reports, stored
tables) go to a fresh run folder under the session's shared folder.
"""
