"""Writers that export a plan as Parquet, CSV or workbooks."""
