"""Inputs and outputs: API page bodies, landing CSV files, the fetcher, table storage."""
