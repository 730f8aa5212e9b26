"""Raw data ingestion: CSV uploads, audits, result corrections and sample tables."""
