-- uses: download_attempts, statement_bounds, parse_lines, running_balance
WITH periods AS (
    SELECT *, (fetched_at, statement_id) AS recency
    FROM download_attempts
    JOIN statement_bounds USING (statement_id)
    WHERE usable AND start_date <= end_date AND header_no IS NOT NULL
), beginnings AS (
    SELECT tenant_id, client_key, start_date AS covered_from, arg_max(opening, recency) AS base
    FROM periods this
    WHERE NOT EXISTS (
        SELECT 1 FROM periods other
        WHERE other.tenant_id = this.tenant_id AND other.client_key = this.client_key
          AND this.start_date - 1 BETWEEN other.start_date AND other.end_date)
    GROUP BY ALL
), owned AS (
    SELECT this.*, line_no, entry_date, running_balance.libelle, total, suppressed
    FROM running_balance
    JOIN parse_lines USING (statement_id, line_no)
    JOIN periods this USING (statement_id)
    WHERE statement_id = (
        SELECT arg_max(other.statement_id, other.recency) FROM periods other
        WHERE other.tenant_id = this.tenant_id AND other.client_key = this.client_key
          AND entry_date BETWEEN other.start_date AND other.end_date)
)
SELECT statement_id, line_no, o.tenant_id, o.client_key, covered_from,
       row_number() OVER stretch AS seq,
       entry_date, libelle, total, suppressed,
       (base + sum(if(suppressed, 0, total)) OVER stretch)::DECIMAL(18, 2) AS solde
FROM owned o
ASOF JOIN beginnings b
    ON o.tenant_id = b.tenant_id AND o.client_key = b.client_key AND entry_date >= covered_from
WINDOW stretch AS (
    PARTITION BY o.tenant_id, o.client_key, covered_from ORDER BY entry_date, line_no)
