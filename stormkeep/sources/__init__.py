"""Readers of release rows, lake listings and index pages, and Parquet/CSV sinks."""
