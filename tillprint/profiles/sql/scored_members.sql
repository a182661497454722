-- Today's customers with their features, segment and score.
SELECT * FROM segment_members JOIN snapshot_scores USING (customer_id)
