"""Warehouse metadata (sources, mappings, routes and rules) and the load plans derived from it.

Functions that take ``mappings`` or ``rules`` expect a snapshot as of a single date; see ``history.as_of``.
"""
