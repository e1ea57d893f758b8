"""DataFrame -> DataFrame operators over commit, log and run data."""
