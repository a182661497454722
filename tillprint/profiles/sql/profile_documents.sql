-- The layered document of each active customer.
WITH layers AS (
    SELECT customer_id, f.profile_layer,
           list(struct_pack(feature, label := f.label, raw, display, context) ORDER BY feature_no) AS entries
    FROM profile_fields f JOIN feature_catalog USING (feature) GROUP BY ALL
), reasons AS (
    SELECT customer_id, direction,
           list(struct_pack(feature, label, family, feature_value, contribution_logodds) ORDER BY rank) AS entries
    FROM customer_drivers GROUP BY ALL
), sums AS (
    SELECT customer_id, map(list(family), list(round(contribution_logodds, 3))) AS l5_families
    FROM driver_families GROUP BY ALL
)
SELECT p.customer_id, cutoff_date AS scoring_cutoff,
       struct_pack(first_purchase_date, last_purchase_date, tenure_days, market) AS l1_attributes,
       behaviour.entries AS l2_behaviour, timing.entries AS l3_temporal,
       struct_pack(segment_id, segment_name, propensity_90d, propensity_decile, predicted_buyer) AS l4_model,
       coalesce(up.entries, []) AS l5_raising, coalesce(down.entries, []) AS l5_lowering, l5_families,
       action, frequency_total AS n_invoices,
       if(median_gap_days IS NULL, 'no_rhythm', if(gap_cv IS NULL, 'no_irregularity', NULL)) AS rhythm_note
FROM customer_profiles p
JOIN sums USING (customer_id)
JOIN (SELECT customer_id, action FROM customer_actions) USING (customer_id)
JOIN layers behaviour ON behaviour.customer_id = p.customer_id AND behaviour.profile_layer = 'L2'
JOIN layers timing ON timing.customer_id = p.customer_id AND timing.profile_layer = 'L3'
LEFT JOIN reasons up ON up.customer_id = p.customer_id AND up.direction = 'raises'
LEFT JOIN reasons down ON down.customer_id = p.customer_id AND down.direction = 'lowers'
