-- Wide rows occurring more than once, all seven texts equal (null equal to null).
SELECT ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io, count(*) AS copies
FROM host_metrics
GROUP BY ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io
HAVING count(*) >= 2
