"""Readers: landed extract tables, CSV landings, paged APIs, asynchronous reports and per-key fetches."""
