"""Page metadata jobs: link extraction, link graph construction and PageRank."""
