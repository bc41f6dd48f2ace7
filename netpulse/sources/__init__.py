"""Readers and writers: raw tables, rate CSV files, traffic-matrix XML, model files."""
