"""addrforge: turn heterogeneous address, parcel and building datasets into uniform tables on Spark.

Source manifests describe where a dataset lives and how its raw fields map onto a standard
address schema (a *conform*). The package evaluates those mappings as native Spark column
expressions and supplies the DataFrame operators that preparation jobs need: readers for the
formats sources are published in, field cleaning, lookup and spatial joins, reprojection,
de-duplication, coordinate backfill, quality reports and resumable streaming ingestion.
"""

__version__ = "0.1.0"
