-- The four-hour windows of all timely bedside readings, with their extremes and the number of those that warn.
WITH timely AS (
    SELECT stay_id, charttime, storetime, feature, if(fahrenheit, (valuenum - 32) * 5 / 9, valuenum) AS reading
    FROM chartevents JOIN feature_rules USING (itemid) JOIN icustays USING (stay_id)
    WHERE feature IN ('hr', 'resp', 'temp', 'sbp') AND valuenum BETWEEN valid_low AND valid_high AND charttime >= intime
      AND storetime BETWEEN charttime - INTERVAL 1 HOUR AND charttime + INTERVAL 6 HOUR
), windows AS (
    SELECT stay_id, date_trunc('hour', charttime) + to_hours(ahead) AS window_end, count(*) AS reading_count,
           max(reading) FILTER (feature = 'hr') AS max_hr, max(reading) FILTER (feature = 'resp') AS max_resp,
           max(reading) FILTER (feature = 'temp') AS max_temp, min(reading) FILTER (feature = 'sbp') AS min_sbp
    FROM timely, generate_series(1, 4) AS steps(ahead)
    GROUP BY ALL
)
SELECT *,
       len(list_filter([max_hr > 90, max_resp > 20, round(max_temp, 2) > 38, min_sbp < 90], lambda met: met))::INTEGER
           AS warning_count,
       (SELECT max(storetime) FROM timely) < window_end + INTERVAL 6 HOUR AS provisional
FROM windows
