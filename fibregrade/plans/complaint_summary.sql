-- Each provider's complaints of one class that were opened on or between two dates.
SELECT csp_id,
       count(*) AS complaint_n,
       count_if(resolved_within_tat) AS on_time_n,
       count_if(resolved_at IS NULL) AS open_n,
       count(DISTINCT connection_id) AS connection_n
FROM complaints
WHERE is_active
  AND primary_class = :class
  AND opened_at >= date(:from_date)
  AND opened_at < date_add(date(:to_date), 1)
GROUP BY csp_id
