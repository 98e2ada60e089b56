SELECT sale_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE date_diff('day', sale_date, (loaded_at AT TIME ZONE 'UTC')::DATE) > 2)::BIGINT AS late_lines,
       CAST(max(date_diff('day', sale_date, (loaded_at AT TIME ZONE 'UTC')::DATE)) AS INTEGER) AS max_lateness_days
FROM std_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
