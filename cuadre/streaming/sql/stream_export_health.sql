-- uses: good_exports
SELECT date_trunc('hour', exported_at) - to_hours(hours_back) AS window_start, count(*) AS exports,
       count(*) FILTER (export_id NOT IN (SELECT export_id FROM good_exports)) AS bad_exports,
       10 * count(*) FILTER (export_id NOT IN (SELECT export_id FROM good_exports)) > count(*)
           AS alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM sheet_exports)
GROUP BY window_start
