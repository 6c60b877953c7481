"""Jobs that read compressed WARC, WET and WAT files from a table or directory (``archive_dir``)."""
