-- Accounts and recurring revenue left of each starting month's cohort, for every month since.
WITH monthly AS (
  SELECT company_id, currency, date_trunc('month', timezone('UTC', taken_at)) AS month,
    coalesce(try_cast(CASE WHEN regexp_full_match(arg_max(mrr, taken_at), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN arg_max(mrr, taken_at) END AS DOUBLE), 0) AS mrr
  FROM account_mrr GROUP BY ALL
), started AS (
  SELECT company_id, currency, min(month) AS cohort_month, arg_min(mrr, month) AS starting FROM monthly WHERE mrr > 0 GROUP BY ALL
), sizes AS (
  SELECT currency, cohort_month, count(*) AS accounts, sum(starting) AS starting_mrr FROM started GROUP BY ALL
), grid AS (
  SELECT *, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM monthly)) + 1))::INT AS months_since FROM sizes
), remaining AS (
  SELECT currency, cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) FILTER (mrr > 0) AS n, sum(mrr) AS mrr
  FROM monthly JOIN started USING (company_id, currency) WHERE month >= cohort_month GROUP BY ALL
)
SELECT currency, timezone('UTC', cohort_month) AS cohort_month, months_since, accounts, coalesce(n, 0) AS retained_accounts, starting_mrr, coalesce(mrr, 0) AS mrr,
  coalesce(n, 0) / accounts * 100 AS account_retention_pct, coalesce(mrr, 0) / starting_mrr * 100 AS revenue_retention_pct
FROM grid LEFT JOIN remaining USING (currency, cohort_month, months_since)
