"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that persist results
write under :func:`cinetally.config.output_root` unless given ``out_dir``.
"""
