"""Readers for the planning exports, as Parquet tables or as folders of workbooks."""
