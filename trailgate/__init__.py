"""Incremental, geofenced publishing of animal GPS tracks on Spark.

From position fixes, movement segments, per-project export boundaries and an opt-in list, the
library works out which rows may be published, which must be withdrawn and which are up to date,
applies those changes to the published tables and their ledgers, and provides audits, previews and
WKT/GeoJSON export, all as DataFrame operators.
"""

__version__ = "0.1.0"
