"""Batch jobs, one subpackage per area.

Every job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``out_dir`` and resume from the existing state when rerun on the same folder.
"""
