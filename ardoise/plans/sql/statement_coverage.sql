-- uses: download_attempts
WITH periods AS (
    SELECT * FROM download_attempts WHERE usable AND start_date <= end_date
), beginnings AS (
    SELECT DISTINCT tenant_id, client_key, start_date AS covered_from
    FROM periods this
    WHERE NOT EXISTS (
        SELECT 1 FROM periods other
        WHERE other.tenant_id = this.tenant_id AND other.client_key = this.client_key
          AND this.start_date - 1 BETWEEN other.start_date AND other.end_date)
)
SELECT p.tenant_id,
       p.client_key,
       covered_from,
       max(end_date) AS covered_to,
       count(*) AS statement_count,
       (covered_from - 1 - lag(covered_to)
           OVER (PARTITION BY p.tenant_id, p.client_key ORDER BY covered_from))::INTEGER AS gap_days
FROM periods p
ASOF JOIN beginnings b
    ON p.tenant_id = b.tenant_id AND p.client_key = b.client_key AND start_date >= covered_from
GROUP BY p.tenant_id, p.client_key, covered_from
