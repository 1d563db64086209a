-- Distinct rows of the KPI fact table.
SELECT DISTINCT * FROM process_kpi_facts
