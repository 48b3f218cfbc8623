SELECT ip_from, CAST(NULL AS BIGINT) AS other_ip_from, 'inverted' AS problem FROM ip_ranges WHERE ip_from > ip_to
UNION ALL
SELECT a.ip_from, b.ip_from, 'overlap' FROM ip_ranges a JOIN ip_ranges b
  ON b.ip_from BETWEEN a.ip_from AND a.ip_to AND (a.ip_from <> b.ip_from OR a.ip_to <> b.ip_to)
