-- Normal class names written in two or more raw spellings.
SELECT lower(regexp_replace(class_name, '^\s+|\s+$', '', 'g')) AS normal_name,
       list_sort(list_distinct(list(class_name))) AS spellings, count(*) AS rows
FROM detections
GROUP BY 1
HAVING count(DISTINCT class_name) >= 2
