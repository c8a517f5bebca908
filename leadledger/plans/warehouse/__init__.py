"""Warehouse load and refresh jobs. Every job is safe to rerun, including after a failure.

Loads that share an ``out_dir`` populate a directory that any other job can use as its source.
"""
