-- uses: link_edges
SELECT DISTINCT crawl, src, dst FROM link_edges
