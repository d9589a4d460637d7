"""Readers and writers: the recorder tree, the standard tables, gap reports and the long table."""
