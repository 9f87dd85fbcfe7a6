"""Writers: text lines, Parquet tables, topic records and upserted tables."""
