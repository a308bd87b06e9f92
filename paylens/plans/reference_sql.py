"""Reference SQL for the batch queries, row by row and without shortcuts.

Each constant states what one query returns, over views named after the
input tables (order_payments, shop_orders, shop_customers, fx_responses,
state_codes), written for DuckDB (its JSON functions read the exchange-rate
bodies); the tests compare each query's DataFrame with it. The reports here are grouped
straight from the row-level fact, so they also check the pre-aggregated
plans the library uses.
"""

# The run's BRL to CLP rate: the latest response's first quote times 0.19, else 180.
RATE_CTE = """
latest AS (
  SELECT response_id, requested_at, http_status, body FROM fx_responses
  ORDER BY requested_at DESC, response_id DESC LIMIT 1
),
latest_quote AS (
  SELECT CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body)
              AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.serie[0]') = 'OBJECT'
              AND json_type(body, '$.serie[0].valor') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
         THEN CAST(json_extract(body, '$.serie[0].valor') AS DOUBLE) END AS quote
  FROM latest
),
run_rate AS (
  SELECT COALESCE((SELECT quote * 0.19 FROM latest_quote WHERE quote IS NOT NULL), 180.0) AS rate
)"""

VALID_CTE = """
valid AS (
  SELECT * FROM order_payments
  WHERE payment_value IS NOT NULL AND NOT isnan(payment_value) AND NOT isinf(payment_value)
    AND payment_value > 0 AND payment_installments >= 1
),
active AS (
  SELECT * FROM shop_orders WHERE order_status IS DISTINCT FROM 'canceled'
)"""

FACT_CTE = f"""WITH {RATE_CTE.strip()},
{VALID_CTE.strip()},
fact AS (
  SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         o.customer_id, o.order_status, c.customer_state,
         p.payment_value * (SELECT rate FROM run_rate) AS payment_value_clp
  FROM valid p JOIN active o ON p.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
)"""

VALID_PAYMENTS_SQL = f"WITH {VALID_CTE.strip()} SELECT * FROM valid"

REJECTED_PAYMENTS_SQL = """
SELECT * FROM order_payments
WHERE NOT COALESCE(payment_value IS NOT NULL AND NOT isnan(payment_value) AND NOT isinf(payment_value)
                   AND payment_value > 0 AND payment_installments >= 1, FALSE)"""

REJECTION_REASONS_SQL = """
SELECT reason, COUNT(*) AS rows FROM (
  SELECT CASE WHEN payment_value IS NULL OR isnan(payment_value) THEN 'amount_missing'
              WHEN isinf(payment_value) THEN 'amount_not_finite'
              WHEN payment_value <= 0 THEN 'amount_not_positive'
              WHEN payment_installments IS NULL THEN 'installments_missing'
              WHEN payment_installments < 1 THEN 'installments_below_one' END AS reason
  FROM order_payments) r
WHERE reason IS NOT NULL GROUP BY reason"""

ACTIVE_ORDERS_SQL = f"WITH {VALID_CTE.strip()} SELECT * FROM active"

ORDER_RETENTION_SQL = """
SELECT COUNT(*) AS orders_read,
       COUNT(*) FILTER (WHERE order_status IS DISTINCT FROM 'canceled') AS orders_kept,
       COUNT(*) FILTER (WHERE order_status = 'canceled') AS orders_dropped
FROM shop_orders"""

CHECK_NON_NEGATIVE_SQL = """
SELECT 'non_negative_amount' AS rule, COUNT(*) AS violations, COUNT(*) = 0 AS passed
FROM order_payments WHERE NOT COALESCE(payment_value >= 0 AND NOT isnan(payment_value), FALSE)"""

CHECK_MIN_INSTALLMENTS_SQL = """
SELECT 'min_installments' AS rule, COUNT(*) AS violations, COUNT(*) = 0 AS passed
FROM order_payments WHERE NOT COALESCE(payment_installments >= 1, FALSE)"""

PAYMENT_ROW_RULES_SQL = f"""{CHECK_NON_NEGATIVE_SQL}
UNION ALL {CHECK_MIN_INSTALLMENTS_SQL}"""

CHECK_UNIQUE_ORDER_ID_SQL = """
SELECT 'unique_order_id' AS rule, v AS violations, v = 0 AS passed FROM (
  SELECT COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM shop_orders) d) AS v
  FROM shop_orders) t"""

FX_FIRST_QUOTE_SQL = """
SELECT response_id, requested_at,
       CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.serie[0]') = 'OBJECT'
             AND json_type(body, '$.serie[0].valor') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
            THEN CAST(json_extract(body, '$.serie[0].valor') AS DOUBLE) END AS quote
FROM (SELECT DISTINCT * FROM fx_responses) r"""

FX_CROSS_RATE_SQL = f"""
SELECT response_id, quote, quote * 0.19 AS rate FROM ({FX_FIRST_QUOTE_SQL}) q"""

FX_FALLBACK_RATE_SQL = f"""
SELECT response_id, CASE WHEN quote IS NULL THEN 180.0 ELSE quote * 0.19 END AS rate,
       quote IS NULL AS used_fallback
FROM ({FX_FIRST_QUOTE_SQL}) q"""

FX_RATE_FOR_RUN_SQL = f"""
WITH q AS ({FX_FIRST_QUOTE_SQL}),
best AS (SELECT * FROM q ORDER BY requested_at DESC, response_id DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT b.response_id, b.requested_at, b.quote,
       CASE WHEN b.quote IS NULL THEN 180.0 ELSE b.quote * 0.19 END AS rate,
       b.quote IS NULL AS used_fallback
FROM one LEFT JOIN best b ON TRUE"""

FX_PAYLOAD_QUALITY_SQL = """
SELECT outcome, COUNT(*) AS responses FROM (
  SELECT CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN COALESCE(json_type(body, '$.serie'), '') <> 'ARRAY' THEN 'no_serie'
              WHEN json_array_length(body, '$.serie') = 0 THEN 'empty_serie'
              WHEN json_type(body, '$.serie[0]') <> 'OBJECT' THEN 'bad_first_quote'
              WHEN COALESCE(json_type(body, '$.serie[0].valor'), '')
                   NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'bad_first_quote'
              ELSE 'quote' END AS outcome
  FROM (SELECT DISTINCT * FROM fx_responses) r) t
GROUP BY outcome"""

CONVERT_CURRENCY_SQL = f"""WITH {RATE_CTE.strip()}, {VALID_CTE.strip()}
SELECT *, payment_value * (SELECT rate FROM run_rate) AS payment_value_clp FROM valid"""

JOIN_PAYMENTS_ORDERS_SQL = f"""WITH {VALID_CTE.strip()}
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.customer_id, o.order_status
FROM valid p JOIN active o ON p.order_id = o.order_id"""

JOIN_CUSTOMERS_SQL = f"""WITH {VALID_CTE.strip()}
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.customer_id, o.order_status, c.customer_state
FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id"""

PAYMENTS_FACT_SQL = f"{FACT_CTE} SELECT * FROM fact"

UNMATCHED_PAYMENTS_SQL = f"""WITH {VALID_CTE.strip()}
SELECT p.*, CASE WHEN p.order_id IS NULL THEN 'null_order_id'
                 WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id) THEN 'canceled_order'
                 ELSE 'unknown_order' END AS reason
FROM valid p WHERE NOT EXISTS (SELECT 1 FROM active o WHERE o.order_id = p.order_id)"""

UNMATCHED_CUSTOMERS_SQL = f"""WITH j AS ({JOIN_PAYMENTS_ORDERS_SQL})
SELECT j.*, CASE WHEN j.customer_id IS NULL THEN 'null_customer_id' ELSE 'unknown_customer' END AS reason
FROM j WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = j.customer_id)"""

CUSTOMER_FANOUT_SQL = f"""WITH j AS ({JOIN_PAYMENTS_ORDERS_SQL}),
rep AS (SELECT customer_id, COUNT(*) AS copies, COUNT(DISTINCT customer_state) AS distinct_states
        FROM shop_customers GROUP BY customer_id HAVING COUNT(*) > 1),
pay AS (SELECT customer_id, COUNT(*) AS payments FROM j GROUP BY customer_id)
SELECT r.customer_id, r.copies, r.distinct_states, COALESCE(p.payments, 0) AS payments,
       COALESCE(p.payments, 0) * (r.copies - 1) AS extra_fact_rows
FROM rep r LEFT JOIN pay p ON r.customer_id = p.customer_id"""

REVENUE_BY_STATE_SQL = f"""{FACT_CTE}
SELECT customer_state, SUM(payment_value) AS revenue_brl, SUM(payment_value_clp) AS revenue_clp,
       COUNT(*) AS transactions
FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state"""

REVENUE_BY_METHOD_SQL = f"""{FACT_CTE}
SELECT payment_type, SUM(payment_value) AS revenue_brl, SUM(payment_value_clp) AS revenue_clp,
       COUNT(*) AS transactions
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type"""

STATE_METHOD_MATRIX_GIVEN_METHODS_SQL = f"""{FACT_CTE}
SELECT customer_state,
       COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type = 'boleto'), 0.0) AS boleto,
       COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type = 'credit_card'), 0.0) AS credit_card,
       COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type = 'debit_card'), 0.0) AS debit_card,
       COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type = 'voucher'), 0.0) AS voucher
FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state"""

STATE_METHOD_CELLS_SQL = f"""{FACT_CTE},
cells AS (SELECT * FROM fact WHERE customer_state IS NOT NULL),
s AS (SELECT DISTINCT customer_state FROM cells),
m AS (SELECT DISTINCT payment_type FROM cells WHERE payment_type IS NOT NULL),
grid AS (SELECT s.customer_state, m.payment_type FROM s, m)
SELECT g.customer_state, g.payment_type, COALESCE(SUM(c.payment_value_clp), 0.0) AS revenue_clp
FROM grid g LEFT JOIN cells c ON g.customer_state = c.customer_state AND g.payment_type = c.payment_type
GROUP BY g.customer_state, g.payment_type"""

CRITICAL_PAYMENTS_SQL = f"""{FACT_CTE}
SELECT order_id, customer_id, order_status, payment_value, payment_value_clp
FROM fact WHERE order_status IN ('canceled', 'unavailable')"""

CRITICAL_ORDERS_SQL = f"SELECT DISTINCT * FROM ({CRITICAL_PAYMENTS_SQL}) c"

CRITICAL_ORDERS_WITH_CANCELED_SQL = f"""WITH {RATE_CTE.strip()}, {VALID_CTE.strip()}
SELECT DISTINCT p.order_id, o.customer_id, o.order_status, p.payment_value,
       p.payment_value * (SELECT rate FROM run_rate) AS payment_value_clp
FROM valid p JOIN shop_orders o ON p.order_id = o.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status IN ('canceled', 'unavailable')"""

METHOD_SHARE_SQL = f"""WITH m AS ({REVENUE_BY_METHOD_SQL})
SELECT payment_type, revenue_clp,
       CASE WHEN (SELECT SUM(revenue_clp) FROM m) <> 0
            THEN ROUND(revenue_clp * 100.0 / (SELECT SUM(revenue_clp) FROM m), 2) END AS share
FROM m"""

REVENUE_RECONCILIATION_SQL = f"""{FACT_CTE},
sums AS (
  SELECT COALESCE(SUM(payment_value_clp), 0.0) AS fact_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE customer_state IS NOT NULL), 0.0) AS by_state_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type IS NOT NULL), 0.0) AS by_method_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE customer_state IS NOT NULL
                                                  AND payment_type IS NOT NULL), 0.0) AS matrix_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE customer_state IS NULL), 0.0) AS null_state_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type IS NULL), 0.0) AS null_method_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE customer_state IS NOT NULL
                                                  AND payment_type IS NULL), 0.0) AS state_null_method_clp
  FROM fact)
SELECT *,
  abs(fact_clp - (by_state_clp + null_state_clp)) <= 1e-9 * greatest(abs(fact_clp), 1e-300)
  AND abs(fact_clp - (by_method_clp + null_method_clp)) <= 1e-9 * greatest(abs(fact_clp), 1e-300)
  AND abs(matrix_clp - (by_state_clp - state_null_method_clp)) <= 1e-9 * greatest(abs(matrix_clp), 1e-300)
  AS consistent
FROM sums"""

DISTINCT_ORDERS_BY_METHOD_SQL = f"""{FACT_CTE}
SELECT payment_type, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS transactions
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type"""

BUYERS_BY_STATE_SQL = f"""WITH {VALID_CTE.strip()}
SELECT c.customer_state, COUNT(DISTINCT c.customer_unique_id) AS buyers,
       COUNT(DISTINCT p.order_id) AS orders, COUNT(*) AS transactions
FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY c.customer_state"""

STATES_RANKED_SQL = f"""WITH s AS ({REVENUE_BY_STATE_SQL})
SELECT *, ROW_NUMBER() OVER (ORDER BY revenue_clp DESC, customer_state ASC) AS rank FROM s"""

METHODS_RANKED_SQL = f"""WITH m AS ({REVENUE_BY_METHOD_SQL})
SELECT *, ROW_NUMBER() OVER (ORDER BY revenue_clp DESC, payment_type ASC) AS rank FROM m"""

TOP_STATE_SQL = f"""WITH r AS ({STATES_RANKED_SQL})
SELECT r.customer_state, COALESCE(sc.state_name, r.customer_state) AS state_name,
       r.revenue_brl, r.revenue_clp, r.transactions
FROM r LEFT JOIN state_codes sc ON sc.state_code = r.customer_state WHERE r.rank = 1"""

TOP_METHOD_SQL = f"""WITH r AS ({METHODS_RANKED_SQL})
SELECT payment_type, revenue_brl, revenue_clp, transactions FROM r WHERE rank = 1"""

CREDIT_CARD_DOMINANCE_SQL = f"""WITH r AS ({STATES_RANKED_SQL}),
{FACT_CTE[len('WITH '):]},
d AS (
  SELECT customer_state,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type = 'credit_card'), 0.0) AS credit_card_clp,
         COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_type IN ('boleto', 'debit_card')), 0.0)
           AS boleto_debit_clp
  FROM fact WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT d.customer_state, d.credit_card_clp, d.boleto_debit_clp,
       d.credit_card_clp > d.boleto_debit_clp AS dominates, r.rank AS state_rank
FROM d LEFT JOIN r ON d.customer_state = r.customer_state"""

BUSINESS_FINDINGS_SQL = f"""WITH ts AS ({TOP_STATE_SQL}), tm AS ({TOP_METHOD_SQL}),
dom AS ({CREDIT_CARD_DOMINANCE_SQL})
SELECT ts.customer_state AS top_state, ts.state_name AS top_state_name,
       ts.revenue_brl AS top_state_revenue_brl, ts.revenue_clp AS top_state_revenue_clp,
       tm.payment_type AS top_method, tm.revenue_brl AS top_method_revenue_brl,
       tm.transactions AS top_method_transactions,
       (SELECT bool_and(dominates) FROM dom WHERE state_rank <= 2) AS leading_states_dominated
FROM ts, tm"""

STATE_NAMES_SQL = """
SELECT s.state_code, COALESCE(sc.state_name, s.state_code) AS state_name
FROM (SELECT DISTINCT customer_state AS state_code FROM shop_customers WHERE customer_state IS NOT NULL) s
LEFT JOIN state_codes sc ON sc.state_code = s.state_code"""

FORMAT_AMOUNTS_SQL = f"""WITH s AS ({REVENUE_BY_STATE_SQL})
SELECT customer_state, format('{{:,d}}', transactions) AS transactions_text,
       format('{{:,.2f}}', revenue_brl) AS revenue_brl_text,
       '$' || format('{{:,.0f}}', revenue_clp) AS revenue_clp_text
FROM s"""

PERCENT_LABEL_SQL = f"""WITH s AS ({METHOD_SHARE_SQL})
SELECT payment_type, CAST(share AS VARCHAR) || '%' AS share_label FROM s"""

STATE_REPORT_SQL = f"""WITH r AS ({STATES_RANKED_SQL})
SELECT r.rank, COALESCE(sc.state_name, r.customer_state) AS state, r.transactions,
       format('{{:,.2f}}', r.revenue_brl) AS revenue_brl_text,
       format('{{:,.2f}}', r.revenue_clp) AS revenue_clp_text
FROM r LEFT JOIN state_codes sc ON sc.state_code = r.customer_state"""

METHOD_REPORT_SQL = f"""WITH m AS ({REVENUE_BY_METHOD_SQL})
SELECT payment_type, format('{{:,d}}', transactions) AS transactions_text,
       '$' || format('{{:,.2f}}', revenue_brl) AS revenue_brl_text,
       '$' || format('{{:,.0f}}', revenue_clp) AS revenue_clp_text
FROM m"""

MATRIX_REPORT_SQL = f"""WITH m AS ({STATE_METHOD_MATRIX_GIVEN_METHODS_SQL})
SELECT m.customer_state AS state_code, COALESCE(sc.state_name, m.customer_state) AS state_name,
       '$' || format('{{:,.0f}}', boleto) AS boleto, '$' || format('{{:,.0f}}', credit_card) AS credit_card,
       '$' || format('{{:,.0f}}', debit_card) AS debit_card, '$' || format('{{:,.0f}}', voucher) AS voucher
FROM m LEFT JOIN state_codes sc ON sc.state_code = m.customer_state"""

METHOD_AUDIT_SQL = f"""WITH m AS ({REVENUE_BY_METHOD_SQL}),
s AS (SELECT payment_type, transactions, revenue_clp,
             CASE WHEN (SELECT SUM(revenue_clp) FROM m) <> 0
                  THEN ROUND(revenue_clp * 100.0 / (SELECT SUM(revenue_clp) FROM m), 2) END AS share
      FROM m)
SELECT payment_type, transactions, revenue_clp, share, CAST(share AS VARCHAR) || '%' AS share_label,
       ROW_NUMBER() OVER (ORDER BY revenue_clp DESC, payment_type ASC) AS rank
FROM s"""

TABLE_QUERY_SQL = f"""WITH m AS ({REVENUE_BY_METHOD_SQL})
SELECT payment_type, transactions, revenue_brl, revenue_clp FROM m"""

CLEAN_AND_VALIDATE_SQL = f"""WITH {VALID_CTE.strip()}
SELECT 'payments' AS "table", (SELECT COUNT(*) FROM order_payments) AS rows_read,
       (SELECT COUNT(*) FROM valid) AS rows_kept
UNION ALL
SELECT 'orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM active)"""

LOAD_SOURCES_SQL = """
SELECT 'order_payments' AS "table", COUNT(*) AS rows FROM order_payments
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'shop_customers', COUNT(*) FROM shop_customers"""

REVENUE_BY_REGION_SQL = f"""WITH s AS ({REVENUE_BY_STATE_SQL})
SELECT sc.macro_region, SUM(s.revenue_brl) AS revenue_brl, SUM(s.revenue_clp) AS revenue_clp,
       SUM(s.transactions) AS transactions, COUNT(*) AS states
FROM s LEFT JOIN state_codes sc ON sc.state_code = s.customer_state
GROUP BY sc.macro_region"""

REPEATED_PAYMENT_ROWS_SQL = """
WITH per_landing AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, loaded_at,
         COUNT(*) AS n
  FROM order_payments
  GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value, loaded_at)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       SUM(n) AS copies, SUM(n - 1) AS exact_copies, MIN(loaded_at) AS first_loaded_at,
       MAX(loaded_at) AS last_loaded_at,
       CASE WHEN payment_value > 0 AND payment_value < CAST('inf' AS DOUBLE) AND payment_installments >= 1
            THEN payment_value * (SUM(n) - 1) ELSE 0.0 END AS extra_value
FROM per_landing
GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value
HAVING SUM(n) > 1"""

LANDING_LAG_BY_METHOD_SQL = f"""WITH {VALID_CTE.strip()},
j AS (SELECT p.payment_type,
             epoch_us(p.loaded_at) - epoch_us(o.order_purchase_timestamp) AS lag
      FROM valid p JOIN active o ON p.order_id = o.order_id
      WHERE p.payment_type IS NOT NULL)
SELECT payment_type, COUNT(*) AS payments, COUNT(*) FILTER (WHERE lag > 30 * 86400000000) AS late_payments,
       CAST(floor(MAX(lag) / 86400000000) AS BIGINT) AS max_lag_days,
       COUNT(*) FILTER (WHERE lag < 0) AS early_payments
FROM j GROUP BY payment_type"""

METHOD_REVENUE_BY_MONTH_SQL = f"""WITH {RATE_CTE.strip()}, {VALID_CTE.strip()}
SELECT CAST(date_trunc('month', o.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS purchase_month,
       p.payment_type,
       SUM(p.payment_value) AS revenue_brl,
       SUM(p.payment_value * (SELECT rate FROM run_rate)) AS revenue_clp, COUNT(*) AS transactions
FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE p.payment_type IS NOT NULL
GROUP BY 1, 2"""

DELIVERY_DELAY_BY_STATE_SQL = f"""WITH {VALID_CTE.strip()}
SELECT c.customer_state, COUNT(*) AS delivered_orders,
       AVG((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400.0)
         AS avg_delivery_days,
       COUNT(*) FILTER (WHERE CAST(o.order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE)
                              > CAST(o.order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE)) AS late_orders
FROM active o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND c.customer_state IS NOT NULL
GROUP BY c.customer_state"""

DEDUPLICATED_REVENUE_BY_STATE_SQL = f"""WITH {RATE_CTE.strip()},
once AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
         FROM order_payments),
valid AS (SELECT * FROM once WHERE payment_value IS NOT NULL AND NOT isnan(payment_value)
            AND NOT isinf(payment_value) AND payment_value > 0 AND payment_installments >= 1),
active AS (SELECT * FROM shop_orders WHERE order_status IS DISTINCT FROM 'canceled')
SELECT c.customer_state, SUM(p.payment_value) AS revenue_brl,
       SUM(p.payment_value * (SELECT rate FROM run_rate)) AS revenue_clp, COUNT(*) AS transactions
FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY c.customer_state"""

INSTALLMENTS_PROFILE_BY_METHOD_SQL = f"""{FACT_CTE}
SELECT payment_type, COUNT(*) AS payments, AVG(payment_installments) AS avg_installments,
       MAX(payment_installments) AS max_installments,
       CASE WHEN SUM(payment_value_clp) <> 0
            THEN SUM(CASE WHEN payment_installments > 1 THEN payment_value_clp ELSE 0 END) * 100.0
                 / SUM(payment_value_clp) END AS multi_installment_share
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type"""

STATE_CODE_VARIANTS_SQL = f"""WITH s AS ({REVENUE_BY_STATE_SQL}),
m AS (SELECT s.*, sc.state_code AS known_code FROM s JOIN state_codes sc
      ON sc.state_code = upper(trim(s.customer_state))),
w AS (SELECT known_code, SUM(revenue_clp) AS state_clp FROM m GROUP BY known_code)
SELECT m.customer_state, m.known_code, m.revenue_brl, m.revenue_clp, m.transactions,
       CASE WHEN w.state_clp <> 0 THEN m.revenue_clp * 100.0 / w.state_clp END AS share_of_state
FROM m JOIN w ON m.known_code = w.known_code
WHERE m.customer_state <> m.known_code"""

LARGE_PAYMENTS_BY_METHOD_SQL = f"""{FACT_CTE}
SELECT payment_type, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE payment_value >= 10000.0) AS large_payments,
       COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_value >= 10000.0), 0.0) AS large_revenue_clp,
       CASE WHEN SUM(payment_value_clp) <> 0
            THEN COALESCE(SUM(payment_value_clp) FILTER (WHERE payment_value >= 10000.0), 0.0) * 100.0
                 / SUM(payment_value_clp) END AS large_share
FROM fact WHERE payment_type IS NOT NULL GROUP BY payment_type"""

PURCHASES_CTE = f"""WITH {RATE_CTE.strip()},
{VALID_CTE.strip()},
purchases AS (
  SELECT p.order_id, p.payment_type, p.payment_value, c.customer_state, c.customer_unique_id,
         CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month
  FROM valid p JOIN active o ON p.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
)"""

QUOTES_CTE = """
series AS (
  SELECT response_id, requested_at, CASE WHEN json_type(body, '$.serie') = 'ARRAY'
         THEN json_extract(body, '$.serie[*]') END AS elements
  FROM (SELECT DISTINCT response_id, requested_at, http_status, body FROM fx_responses) r
  WHERE http_status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
elements AS (
  SELECT response_id, requested_at, unnest(elements) AS element,
         generate_subscripts(elements, 1) AS place FROM series
),
quotes AS (
  SELECT response_id, requested_at, place, CAST(json_extract(element, '$.valor') AS DOUBLE) AS quote,
         TRY_CAST(substr(json_extract_string(element, '$.fecha'), 1, 10) AS DATE) AS quote_date
  FROM elements
  WHERE json_type(element, '$.valor') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
    AND json_type(element, '$.fecha') = 'VARCHAR'
),
daily_quotes AS (
  SELECT quote_date, COUNT(DISTINCT response_id) AS responses,
         arg_max(response_id, (requested_at, response_id, -place)) AS response_id,
         arg_max(quote, (requested_at, response_id, -place)) AS quote
  FROM quotes WHERE quote > 0 AND quote_date IS NOT NULL GROUP BY quote_date
)"""

FX_DAILY_QUOTES_SQL = f"WITH {QUOTES_CTE.strip()} SELECT * FROM daily_quotes"

REVENUE_AT_DAILY_RATES_SQL = f"""{PURCHASES_CTE}, {QUOTES_CTE.strip()},
valued AS (
  SELECT p.*, (SELECT rate FROM run_rate) AS rate, q.quote
  FROM purchases p ASOF LEFT JOIN daily_quotes q ON p.purchase_date >= q.quote_date
)
SELECT purchase_month, COUNT(*) AS payments, SUM(payment_value) AS revenue_brl,
       SUM(payment_value * rate) AS revenue_clp,
       SUM(payment_value * COALESCE(quote * 0.19, 180.0)) AS revenue_clp_daily,
       COUNT(*) FILTER (WHERE quote IS NULL) AS fallback_payments
FROM valued GROUP BY purchase_month"""

PAYMENT_VALUE_OUTLIERS_BY_METHOD_SQL = f"""{FACT_CTE},
medians AS (SELECT payment_type, median(payment_value) AS median_value FROM fact
            WHERE payment_type IS NOT NULL GROUP BY payment_type),
marked AS (SELECT f.*, median_value, payment_value > 10 * median_value * (1 + 1e-9) AS far
           FROM fact f JOIN medians m USING (payment_type))
SELECT payment_type, COUNT(*) AS payments, any_value(median_value) AS median_value,
       COUNT(*) FILTER (WHERE far) AS outliers,
       COALESCE(SUM(payment_value) FILTER (WHERE far), 0.0) AS outlier_brl,
       COALESCE(SUM(payment_value) FILTER (WHERE far), 0.0) * 100 / SUM(payment_value) AS outlier_share
FROM marked GROUP BY payment_type"""

BUYER_COHORTS_SQL = f"""{PURCHASES_CTE},
cohorts AS (SELECT customer_unique_id, MIN(purchase_month) AS cohort_month FROM purchases GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_buyers FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month) AS months_since,
       any_value(cohort_buyers) AS cohort_buyers, COUNT(DISTINCT customer_unique_id) AS buyers,
       COUNT(DISTINCT customer_unique_id) * 100.0 / any_value(cohort_buyers) AS retention,
       SUM(payment_value) AS revenue_brl
FROM purchases JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, purchase_month"""

REVENUE_CONCENTRATION_BY_STATE_SQL = f"""{PURCHASES_CTE},
spent AS (SELECT customer_state, customer_unique_id, SUM(payment_value) AS brl FROM purchases
          WHERE customer_state IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, SUM(brl) OVER (PARTITION BY customer_state ORDER BY brl DESC, customer_unique_id
                                    ROWS UNBOUNDED PRECEDING) AS so_far,
                  ROW_NUMBER() OVER (PARTITION BY customer_state ORDER BY brl DESC, customer_unique_id) AS place,
                  SUM(brl) OVER (PARTITION BY customer_state) AS total
           FROM spent)
SELECT customer_state, COUNT(*) AS buyers, any_value(total) AS revenue_brl,
       MAX(brl) * 100 / any_value(total) AS top_buyer_share,
       MIN(place) FILTER (WHERE so_far >= total / 2 * (1 - 1e-9)) AS buyers_for_half
FROM ranked GROUP BY customer_state"""

PAYMENT_METHOD_COMBINATIONS_SQL = f"""{FACT_CTE},
orders_paid AS (SELECT order_id, string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS methods,
                       COUNT(*) AS n, SUM(payment_value) AS brl FROM fact GROUP BY order_id)
SELECT methods, COUNT(*) AS orders, SUM(n)::BIGINT AS payments, SUM(brl) AS revenue_brl
FROM orders_paid GROUP BY methods"""

# Rows without a landing time enter with the last run.
_LANDED = "COALESCE({}loaded_at, TIMESTAMPTZ '2026-01-01 00:00:00+00')"
INCREMENTAL_FACT_LOAD_SQL = f"""WITH {VALID_CTE.strip()},
periods AS (
  SELECT * FROM (VALUES (1, TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '2025-06-01 00:00:00+00'),
                        (2, TIMESTAMPTZ '2025-06-01 00:00:00+00', TIMESTAMPTZ '2026-01-01 00:00:00+00'),
                        (3, TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00')
                ) t(run, since, until)
),
fact AS (
  SELECT p.payment_value, {_LANDED.format('p.')} AS paid, greatest({_LANDED.format('p.')}, {_LANDED.format('o.')}) AS entered
  FROM valid p JOIN active o ON p.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT run, (SELECT COUNT(*) FROM order_payments WHERE {_LANDED.format('')} >= since AND {_LANDED.format('')} < until) AS payments_taken,
       (SELECT COUNT(*) FROM shop_orders WHERE {_LANDED.format('')} >= since AND {_LANDED.format('')} < until) AS orders_taken,
       (SELECT COUNT(*) FROM fact WHERE entered >= since AND entered < until) AS fact_rows_added,
       (SELECT COUNT(*) FROM fact WHERE entered >= since AND entered < until AND paid < since) AS late_matches,
       (SELECT COUNT(*) FROM fact WHERE entered < until) AS fact_rows,
       (SELECT COALESCE(SUM(payment_value), 0) FROM fact WHERE entered < until) AS revenue_brl
FROM periods"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
REVENUE_CORRECTIONS_BY_STATE_SQL = f"""WITH {VALID_CTE.strip()},
counted AS (
  SELECT c.customer_state, p.payment_value AS brl, o.order_status IS DISTINCT FROM 'canceled' AS after,
         p.loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
           AND o.order_purchase_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS before
  FROM valid p JOIN shop_orders o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT customer_state, COALESCE(SUM(brl) FILTER (before), 0.0) AS published_brl,
       COALESCE(SUM(brl) FILTER (after AND NOT before), 0.0) AS added_brl,
       COALESCE(SUM(brl) FILTER (before AND NOT after), 0.0) AS removed_brl,
       COALESCE(SUM(brl) FILTER (after), 0.0) AS revenue_brl, COUNT(*) FILTER (after) AS transactions
FROM counted WHERE customer_state IS NOT NULL AND (before OR after) GROUP BY customer_state"""

REVENUE_AT_EVERY_LEVEL_SQL = f"""WITH {VALID_CTE.strip()},
rows AS (
  SELECT s.macro_region, c.customer_state, p.payment_type,
         CAST(date_trunc('month', o.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS purchase_month,
         CAST(CAST(p.payment_value AS VARCHAR) AS DECIMAL(38, 10)) AS brl
  FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN state_codes s ON s.state_code = c.customer_state
)
SELECT COALESCE(NULLIF(concat_ws('+', CASE WHEN GROUPING(macro_region) = 0 THEN 'macro_region' END,
                                 CASE WHEN GROUPING(customer_state) = 0 THEN 'customer_state' END,
                                 CASE WHEN GROUPING(payment_type) = 0 THEN 'payment_type' END,
                                 CASE WHEN GROUPING(purchase_month) = 0 THEN 'purchase_month' END), ''), 'total') AS level,
       macro_region, customer_state, payment_type, purchase_month, COUNT(*) AS payments, CAST(SUM(brl) AS DOUBLE) AS revenue_brl
FROM rows
GROUP BY GROUPING SETS (
  (), (payment_type), (purchase_month), (payment_type, purchase_month),
  (macro_region), (macro_region, payment_type), (macro_region, purchase_month),
  (macro_region, payment_type, purchase_month),
  (macro_region, customer_state), (macro_region, customer_state, payment_type),
  (macro_region, customer_state, purchase_month), (macro_region, customer_state, payment_type, purchase_month))
HAVING COUNT(*) > 0"""

UNUSUAL_REVENUE_DAYS_SQL = f"""WITH {VALID_CTE.strip()},
days AS (
  SELECT CAST(o.order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n, SUM(p.payment_value) AS brl
  FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1
),
calendar AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days
),
filled AS (
  SELECT c.day, COALESCE(d.n, 0) AS n, COALESCE(d.brl, 0.0) AS brl FROM calendar c LEFT JOIN days d ON d.day = c.day
),
compared AS (
  SELECT *, CASE WHEN COUNT(*) OVER weeks = 28 THEN MEDIAN(brl) OVER weeks END AS usual
  FROM filled WINDOW weeks AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day AS purchase_day, n AS payments, brl AS revenue_brl, usual AS usual_brl,
       COALESCE(brl > 3 * usual * (1 + 1e-9), FALSE) AS unusual
FROM compared"""

PURCHASE_SESSIONS_SQL = f"""WITH {VALID_CTE.strip()},
rows AS (
  SELECT c.customer_unique_id, p.order_id, p.payment_value, o.order_purchase_timestamp AS bought
  FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
),
gaps AS (
  SELECT *, COALESCE(bought - LAG(bought) OVER (PARTITION BY customer_unique_id ORDER BY bought) <= INTERVAL 24 HOURS, FALSE)
         AS goes_on
  FROM rows
),
numbered AS (
  SELECT *, SUM(CASE WHEN goes_on THEN 0 ELSE 1 END)
         OVER (PARTITION BY customer_unique_id ORDER BY bought, goes_on ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT customer_unique_id, MIN(bought) AS session_start, MAX(bought) AS session_end, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS payments, SUM(payment_value) AS revenue_brl
FROM numbered GROUP BY customer_unique_id, session"""

INSTALLMENT_CASH_FLOW_SQL = f"""WITH {RATE_CTE.strip()},
{VALID_CTE.strip()},
rows AS (
  SELECT date_trunc('month', o.order_purchase_timestamp AT TIME ZONE 'UTC') AS month, p.payment_installments AS n,
         p.payment_value / p.payment_installments AS part
  FROM valid p JOIN active o ON p.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
),
parts AS (
  SELECT CAST(month + to_months(CAST(i AS INTEGER)) AS DATE) AS due_month, i > 0 AS carried, part
  FROM (SELECT *, unnest(range(LEAST(n, 60))) AS i FROM rows)
  UNION ALL
  SELECT NULL, TRUE, part * (n - 60) FROM rows WHERE n > 60
)
SELECT due_month, COUNT(*) AS payments, SUM(part) AS due_brl, COALESCE(SUM(part) FILTER (carried), 0.0) AS carried_brl,
       SUM(part * (SELECT rate FROM run_rate)) AS due_clp
FROM parts GROUP BY due_month"""

# Every pair of names of a state is compared.
REVENUE_BY_CITY_SQL = f"""WITH RECURSIVE {VALID_CTE.strip()},
texts AS (
  SELECT *, trim(regexp_replace(strip_accents(lower(customer_city)), ' +', ' ', 'g'), ' ') AS name FROM shop_customers
),
names AS (SELECT customer_state, name, COUNT(*) AS uses FROM texts WHERE name IS NOT NULL GROUP BY ALL),
meant AS (
  SELECT a.customer_state, a.name, arg_min(b.name, (-b.uses, b.name)) AS meant
  FROM names a JOIN names b ON a.customer_state IS NOT DISTINCT FROM b.customer_state AND b.uses >= 2 * a.uses
       AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
  GROUP BY ALL
),
steps AS (
  SELECT customer_state, name, name AS city FROM names
  UNION ALL
  SELECT s.customer_state, s.name, m.meant FROM steps s
  JOIN meant m ON m.customer_state IS NOT DISTINCT FROM s.customer_state AND m.name = s.city
),
cities AS (
  SELECT customer_state, name, city FROM steps s
  WHERE NOT EXISTS (SELECT 1 FROM meant m WHERE m.customer_state IS NOT DISTINCT FROM s.customer_state AND m.name = s.city)
)
SELECT t.customer_state, c.city, COUNT(DISTINCT t.customer_city) AS spellings, COUNT(*) AS payments,
       SUM(p.payment_value) AS revenue_brl
FROM valid p JOIN active o ON p.order_id = o.order_id JOIN texts t ON o.customer_id = t.customer_id
LEFT JOIN cities c ON c.customer_state IS NOT DISTINCT FROM t.customer_state AND c.name = t.name
GROUP BY t.customer_state, c.city"""

BY_QUERY = {
    "purchase_sessions": PURCHASE_SESSIONS_SQL,
    "installment_cash_flow": INSTALLMENT_CASH_FLOW_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "stream_payments_and_orders": PAYMENTS_FACT_SQL,
    "revenue_corrections_by_state": REVENUE_CORRECTIONS_BY_STATE_SQL,
    "unusual_revenue_days": UNUSUAL_REVENUE_DAYS_SQL,
    "load_sources": LOAD_SOURCES_SQL,
    "valid_payments": VALID_PAYMENTS_SQL,
    "rejected_payments": REJECTED_PAYMENTS_SQL,
    "rejection_reasons": REJECTION_REASONS_SQL,
    "active_orders": ACTIVE_ORDERS_SQL,
    "order_retention": ORDER_RETENTION_SQL,
    "check_non_negative": CHECK_NON_NEGATIVE_SQL,
    "check_min_installments": CHECK_MIN_INSTALLMENTS_SQL,
    "check_unique_order_id": CHECK_UNIQUE_ORDER_ID_SQL,
    "fx_first_quote": FX_FIRST_QUOTE_SQL,
    "fx_cross_rate": FX_CROSS_RATE_SQL,
    "fx_fallback_rate": FX_FALLBACK_RATE_SQL,
    "fx_rate_for_run": FX_RATE_FOR_RUN_SQL,
    "fx_payload_quality": FX_PAYLOAD_QUALITY_SQL,
    "convert_currency": CONVERT_CURRENCY_SQL,
    "join_payments_orders": JOIN_PAYMENTS_ORDERS_SQL,
    "join_customers": JOIN_CUSTOMERS_SQL,
    "payments_fact": PAYMENTS_FACT_SQL,
    "unmatched_payments": UNMATCHED_PAYMENTS_SQL,
    "unmatched_customers": UNMATCHED_CUSTOMERS_SQL,
    "customer_fanout": CUSTOMER_FANOUT_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "revenue_by_method": REVENUE_BY_METHOD_SQL,
    "state_method_matrix_given_methods": STATE_METHOD_MATRIX_GIVEN_METHODS_SQL,
    "state_method_cells": STATE_METHOD_CELLS_SQL,
    "critical_payments": CRITICAL_PAYMENTS_SQL,
    "critical_orders": CRITICAL_ORDERS_SQL,
    "critical_orders_with_canceled": CRITICAL_ORDERS_WITH_CANCELED_SQL,
    "method_share": METHOD_SHARE_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "distinct_orders_by_method": DISTINCT_ORDERS_BY_METHOD_SQL,
    "buyers_by_state": BUYERS_BY_STATE_SQL,
    "states_ranked": STATES_RANKED_SQL,
    "methods_ranked": METHODS_RANKED_SQL,
    "credit_card_dominance": CREDIT_CARD_DOMINANCE_SQL,
    "method_audit": METHOD_AUDIT_SQL,
    "table_query": TABLE_QUERY_SQL,
    "payments_analysis_run": METHOD_AUDIT_SQL,
    "analyze_payments": PAYMENTS_FACT_SQL,
    "stream_valid_payments": VALID_PAYMENTS_SQL,
    "stream_payments_fact": PAYMENTS_FACT_SQL,
    "stream_revenue_by_state": REVENUE_BY_STATE_SQL,
    "stream_revenue_by_method": REVENUE_BY_METHOD_SQL,
    "stream_critical_orders": CRITICAL_ORDERS_SQL,
    "stream_fx_rate": FX_RATE_FOR_RUN_SQL,
    "stream_contract_monitor": PAYMENT_ROW_RULES_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "repeated_payment_rows": REPEATED_PAYMENT_ROWS_SQL,
    "landing_lag_by_method": LANDING_LAG_BY_METHOD_SQL,
    "method_revenue_by_month": METHOD_REVENUE_BY_MONTH_SQL,
    "delivery_delay_by_state": DELIVERY_DELAY_BY_STATE_SQL,
    "deduplicated_revenue_by_state": DEDUPLICATED_REVENUE_BY_STATE_SQL,
    "installments_profile_by_method": INSTALLMENTS_PROFILE_BY_METHOD_SQL,
    "state_code_variants": STATE_CODE_VARIANTS_SQL,
    "large_payments_by_method": LARGE_PAYMENTS_BY_METHOD_SQL,
    "fx_daily_quotes": FX_DAILY_QUOTES_SQL,
    "revenue_at_daily_rates": REVENUE_AT_DAILY_RATES_SQL,
    "payment_value_outliers_by_method": PAYMENT_VALUE_OUTLIERS_BY_METHOD_SQL,
    "buyer_cohorts": BUYER_COHORTS_SQL,
    "revenue_concentration_by_state": REVENUE_CONCENTRATION_BY_STATE_SQL,
    "payment_method_combinations": PAYMENT_METHOD_COMBINATIONS_SQL,
    "incremental_fact_load": INCREMENTAL_FACT_LOAD_SQL,
}

# Queries whose checks reject some inputs: the reference SQL applies only
# where the inputs pass them (the odd-rows sample repeats active order ids).
CONTRACT_BOUND = {"clean_and_validate": CLEAN_AND_VALIDATE_SQL}
