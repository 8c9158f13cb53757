"""Row images for the audit log: a whole row as a JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep NULL fields as JSON null; full timestamp precision.
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_image(columns: list[str], prefix: str | None = None) -> Column:
    """JSON object of the named columns, NULLs included, in column order."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in columns]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)
