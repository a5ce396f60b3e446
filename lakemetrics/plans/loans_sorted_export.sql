-- The extract numbered in category order.
SELECT row_number() OVER (
           ORDER BY loan_category NULLS FIRST, loan_id NULLS FIRST, amount NULLS FIRST
       ) AS sort_position,
       loan_category, loan_id, amount
FROM loan_extract
