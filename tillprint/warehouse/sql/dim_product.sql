-- Each product's most used description, and the best keyword that stands alone in it.
SELECT *,
       if(description IS NULL, 'unknown', coalesce((
           SELECT first(k.product_group ORDER BY k.priority, k.product_group)
           FROM product_keywords k
           WHERE regexp_matches(' ' || description || ' ', '\W' || regexp_escape(k.keyword) || '\W')
       ), 'other')) AS product_group
FROM (
    SELECT stock_code, first(wording ORDER BY uses DESC, wording) AS description,
           count(wording) AS n_descriptions
    FROM (
        SELECT stock_code, description AS wording, count(description) AS uses
        FROM stage_lines WHERE include_in_core GROUP BY ALL
    )
    GROUP BY stock_code
)
