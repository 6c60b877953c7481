"""Jobs that need only the crawl index: finding, counting and validating topic pages."""
