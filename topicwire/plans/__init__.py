"""Named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder of Parquet tables (``headlines.parquet``,
``doc_topic_exports.parquet``, ...). Jobs that write files write below the
session's shared checkpoint folder and return what they wrote, read back.
"""
