"""Jobs that fetch page text and measure its topic relevance."""
