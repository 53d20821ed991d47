"""Data quality audits for the sources, lookup tables and marts.

Each audit takes a session and ``data_dir`` (a built warehouse or a directory of exports) and returns its findings.
Audits that compare two exports take ``export_dir``, a directory containing both.
"""
