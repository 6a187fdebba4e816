"""Data sources and sinks: raw responses, uploads, archives, JSON envelopes and Parquet tables."""
