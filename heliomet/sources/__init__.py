"""Readers and writers of input tables, configuration, logger files, snapshots and ledgers."""
