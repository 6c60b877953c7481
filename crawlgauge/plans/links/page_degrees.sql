-- uses: distinct_edges
SELECT crawl, id, count(*) FILTER (id = dst) AS in_degree, count(*) FILTER (id = src) AS out_degree,
       bool_or(src = dst) AS has_self_loop
FROM distinct_edges, unnest(list_distinct([src, dst])) AS ends(id)
GROUP BY crawl, id
