-- KPI values that changed between the two latest loads of the fact table.
WITH d AS (
    SELECT insert_date FROM (SELECT DISTINCT insert_date FROM process_kpi_facts WHERE insert_date IS NOT NULL)
    ORDER BY insert_date DESC LIMIT 2
),
dates AS (SELECT min(insert_date) AS d1, max(insert_date) AS d2 FROM d),
long AS (
    SELECT DISTINCT f.process_id, f.insert_date, u.kpi, u.v
    FROM process_kpi_facts f,
         (SELECT 'kpi_t1_t0' AS kpi UNION ALL SELECT 'kpi_t2_t0' UNION ALL SELECT 'kpi_t3_t0' UNION ALL SELECT 'kpi_t5_t4') k,
         LATERAL (SELECT k.kpi, CASE k.kpi WHEN 'kpi_t1_t0' THEN f.kpi_t1_t0 WHEN 'kpi_t2_t0' THEN f.kpi_t2_t0
                                           WHEN 'kpi_t3_t0' THEN f.kpi_t3_t0 ELSE f.kpi_t5_t4 END AS v) u
)
SELECT a.process_id, a.kpi, a.v AS value_before, b.v AS value_after
FROM long a JOIN long b ON a.process_id = b.process_id AND a.kpi = b.kpi, dates
WHERE a.insert_date = dates.d1 AND b.insert_date = dates.d2 AND a.v IS DISTINCT FROM b.v
