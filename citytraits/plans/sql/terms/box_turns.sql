-- The boxes, numbered from 1 in collection order.
SELECT *, row_number() OVER (ORDER BY city_pos) AS turn FROM city_boxes
