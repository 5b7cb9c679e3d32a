"""Readers and writers: declared-schema tables, delimited files, workbooks, JDBC, sinks."""
