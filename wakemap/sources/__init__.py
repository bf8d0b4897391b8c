"""Readers and writers for daily files, charts, input tables, stored results and ledgers."""
