"""Readers and writers: landed topic tables, landed text files and table formats."""
