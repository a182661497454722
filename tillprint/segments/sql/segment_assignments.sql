-- Each customer's nearest saved centre.
SELECT DISTINCT ON (customer_id) *
FROM (
    SELECT customer_id, segment_no AS segment_id, segment_name,
           sqrt(sum((x - coordinate) ** 2 ORDER BY feature)) AS distance
    FROM point_coordinates JOIN saved_centres USING (feature) GROUP BY ALL
)
ORDER BY distance, segment_id
