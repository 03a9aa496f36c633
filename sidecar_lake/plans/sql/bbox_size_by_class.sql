-- Mean box width, height and area and the largest area per class.
WITH b AS (
  SELECT class_name, abs(CAST(x2 AS DOUBLE) - CAST(x1 AS DOUBLE)) AS w,
         abs(CAST(y2 AS DOUBLE) - CAST(y1 AS DOUBLE)) AS h
  FROM detections
)
SELECT class_name, count(*) AS rows, avg(w) AS mean_width, avg(h) AS mean_height,
       avg(w * h) AS mean_area, max(w * h) AS max_area
FROM b
GROUP BY class_name
