-- Every kept cpu sample once per window of 30 s (every 10 s) that holds it.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN CAST('1970-01-01 ' || trim(ts, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS TIMESTAMP) END AS t, server_id, CASE WHEN regexp_full_match(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(cpu_pct, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS cpu_pct
  FROM cpu_landed
)
SELECT server_id, t AS ts, cpu_pct,
       time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND AS window_start,
       time_bucket(INTERVAL 10 SECOND, t) - i * INTERVAL 10 SECOND + INTERVAL 30 SECOND AS window_end
FROM c, range(3) r(i)
WHERE t IS NOT NULL AND server_id IS NOT NULL
