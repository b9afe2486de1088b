"""Pipelines and reports: sales (``sales``, ``sales_reports``), ads (``ads``), social (``social``),
entity graphs (``graphs``), the refund risk model (``risk``), landings (``landing``) and publishing
(``publish``). Each report is a pure function of DataFrames plus a ``*_job(spark, base_dir)`` wrapper
that reads the landed tables under ``base_dir``."""
