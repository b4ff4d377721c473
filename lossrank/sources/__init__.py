"""Readers and writers: the loan book, CSV exports, ranked exports, model store."""
