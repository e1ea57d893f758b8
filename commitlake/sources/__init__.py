"""Readers and writers: input tables, landed snapshots, the REST API, and warehouse tables."""
