SELECT * FROM segment_assignments JOIN current_snapshot USING (customer_id)
