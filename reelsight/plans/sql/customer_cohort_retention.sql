WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
  FROM rental_current_state_merge WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / max(cohort_customers) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
