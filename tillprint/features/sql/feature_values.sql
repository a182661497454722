-- One row per customer, cutoff and feature, with the catalog's entry and the logged value.
SELECT *, if(is_skewed AND value IS NOT NULL, ln(1 + greatest(value, 0)), value) AS damped
FROM (
    SELECT split, customer_id, cutoff_date,
           COLUMNS(* EXCLUDE (split, customer_id, cutoff_date, country))::DOUBLE
    FROM customer_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, customer_id, cutoff_date))))
JOIN feature_catalog USING (feature)
