WITH ips AS (
    SELECT DISTINCT ip FROM raw_event WHERE ip IS NOT NULL AND ip <> ''
), parsed AS (
    SELECT ip, regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') AS valid,
        CASE WHEN regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])[.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN
            CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
    FROM ips
)
SELECT p.ip, r.country_code, r.country_name, r.region, r.city,
    CASE WHEN NOT p.valid THEN 'invalid IPv4 address' WHEN r.ip_from IS NULL THEN 'address not in any range' END AS error
FROM parsed p LEFT JOIN ip_ranges r ON p.n BETWEEN r.ip_from AND r.ip_to
