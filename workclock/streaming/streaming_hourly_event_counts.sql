-- Events, BLOCK events and distinct processes per event hour.
SELECT date_trunc('hour', event_datetime) AS event_hour, count(*) AS events,
       count(*) FILTER (WHERE process_status = 'BLOCK') AS blocked_events,
       count(DISTINCT process_id) AS processes
FROM process_tracking WHERE event_datetime IS NOT NULL
GROUP BY ALL
