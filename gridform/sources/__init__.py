"""Scans of the landed feeds, the HTML table reader and the dataset sinks."""
