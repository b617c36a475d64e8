"""Readers, writers and persisted tables. Paths can be any URI supported by the cluster's Hadoop configuration."""
