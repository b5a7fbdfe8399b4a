"""Readers and writers: delivery text files, panel CSV, split data sets, reports, Parquet tables."""
