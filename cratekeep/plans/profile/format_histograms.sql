WITH widths (measure, width) AS (
    VALUES ('size', 1::DOUBLE), ('mb_per_minute', 0.0625), ('minutes', 0.25)
)
SELECT format, measure, floor(value / width) * width AS bin_start, bin_start + width AS bin_end, count(*) AS tracks
FROM track_measures JOIN widths USING (measure)
GROUP BY ALL
