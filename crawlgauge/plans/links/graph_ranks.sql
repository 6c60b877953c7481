-- Ten PageRank iterations on each of the graphs that the ranking jobs use.
-- uses: prune_links, distinct_edges, host_link_graph, sample_topic_pages, word_frequency
WITH RECURSIVE sampled AS (
    SELECT DISTINCT crawl, src, dst
    FROM response_records JOIN record_links USING (path, ordinal, src)
    WHERE url IN (SELECT url FROM sample_topic_pages)
),
strengths AS (
    SELECT mode AS variant, crawl, src, dst, 1 AS strength FROM prune_links
    UNION ALL SELECT 'biased', crawl, src, dst, 1 FROM prune_links WHERE mode = 'closed'
    UNION ALL SELECT 'unpruned', crawl, src, dst, 1 FROM distinct_edges
    UNION ALL SELECT 'hosts', '', src_host, dst_host, sum(n_links) FROM host_link_graph GROUP BY ALL
    UNION ALL SELECT 'sampled', e.*, 1 FROM sampled e
              SEMI JOIN sampled s ON s.crawl = e.crawl AND s.src = e.dst
),
edges AS MATERIALIZED (
    SELECT *, strength / sum(strength) OVER (PARTITION BY variant, crawl, src) AS weight
    FROM strengths
),
preferences AS (
    SELECT variant, v.crawl, id,
           if(variant = 'biased', coalesce(max(f.word_frequency), 0), 1) AS preference
    FROM (SELECT DISTINCT variant, crawl, unnest([src, dst]) AS id FROM edges) v
    LEFT JOIN word_frequency f ON f.crawl = v.crawl AND f.url = id
    GROUP BY variant, v.crawl, id
),
nodes AS MATERIALIZED (
    SELECT variant, crawl, id,
           coalesce(preference / nullif(avg(preference) OVER (PARTITION BY variant, crawl), 0), 1)
               AS bias
    FROM preferences
),
ranks(iteration, variant, crawl, id, bias, value) AS (
    SELECT 0, variant, crawl, id, bias, bias FROM nodes
    UNION ALL
    SELECT iteration + 1, variant, crawl, id, bias, 0.15 * bias + 0.85 * coalesce(inflow, 0)
    FROM ranks LEFT JOIN (
        SELECT variant, crawl, dst AS id, sum(value * weight) AS inflow
        FROM ranks JOIN edges USING (variant, crawl) WHERE src = ranks.id
        GROUP BY variant, crawl, dst
    ) USING (variant, crawl, id)
    WHERE iteration < 10
)
SELECT variant, crawl, id, bias, value / avg(value) OVER (PARTITION BY variant, crawl) AS pagerank
FROM ranks
WHERE iteration = 10
