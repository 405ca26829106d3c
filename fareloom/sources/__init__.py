"""Data readers and writers. A location is any path or URI that Spark's file systems support."""
