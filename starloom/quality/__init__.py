"""Data quality reports on issues in the feeds and on the rows that a load excludes."""
