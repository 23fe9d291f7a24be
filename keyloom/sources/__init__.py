"""Table readers and writers. All paths may be on any Hadoop-compatible file system."""
