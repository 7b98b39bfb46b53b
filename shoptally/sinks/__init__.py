"""Writers for atomically replaced Parquet tables, the keyed cell store and a live wide-column store."""
