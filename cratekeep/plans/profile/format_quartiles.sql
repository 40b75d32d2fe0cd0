-- The five-number summary of each measure and format.
SELECT measure, format, count(*) AS tracks, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM track_measures
GROUP BY measure, format
