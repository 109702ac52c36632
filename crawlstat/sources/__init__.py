"""Readers, partitioned table storage, archive import and exports."""
