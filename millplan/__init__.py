"""Material requirements planning for tube mills, as Spark jobs."""

__version__ = "0.2.0"
