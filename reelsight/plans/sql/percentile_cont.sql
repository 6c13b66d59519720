SELECT staff_id,
       PERCENTILE_CONT(0.5) WITHIN GROUP (ORDER BY CAST(amount AS DOUBLE)) AS median_amount,
       PERCENTILE_CONT(0.8) WITHIN GROUP (ORDER BY CAST(amount AS DOUBLE)) AS p80_amount
FROM payment GROUP BY staff_id
