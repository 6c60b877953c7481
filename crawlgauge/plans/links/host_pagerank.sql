-- uses: graph_ranks, host_link_graph
SELECT id AS host, pagerank,
       (SELECT count(DISTINCT src_host) FROM host_link_graph WHERE dst_host = id) AS n_linking_hosts
FROM graph_ranks
WHERE variant = 'hosts'
