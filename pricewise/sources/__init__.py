"""Readers and writers: table folders, the paged catalog source, CSV and publish sinks."""
