"""DuckDB SQL over the raw tables that defines the expected output of the checks and reports."""

from offerlens.queries.cleaning_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_EVENTS_SQL,
    CLEAN_OFFERS_SQL,
)
from offerlens.queries.features_sql import (
    CUSTOMER_FEATURES_SQL,
    JOINED_RECEIPTS_SQL,
    TRAINING_RECEIPTS_SQL,
)
from offerlens.queries.labels_sql import LABEL_RECEIPTS_SQL, SPLIT_RECEIPTS_SQL

CHECK_ROW_COUNTS_SQL = f"""
WITH logged AS (
  SELECT person, value['offer id'], time FROM transcript WHERE event = 'offer received'),
labels AS ({LABEL_RECEIPTS_SQL}), receipts AS ({SPLIT_RECEIPTS_SQL})
SELECT *, observed = expected AS passed
FROM (VALUES
  ('labels', (SELECT count(*) FROM labels), (SELECT count(*) FROM (SELECT DISTINCT * FROM logged))),
  ('no_repeated_receipts', (SELECT count(*) FROM labels), (SELECT count(*) FROM logged)),
  ('cutoff_join', (SELECT count(*) FROM receipts), (SELECT count(*) FROM labels)),
  ('customer_features', (SELECT count(*) FROM ({CUSTOMER_FEATURES_SQL})),
                        (SELECT count(*) FROM customer_profiles)),
  ('offer_join', (SELECT count(*) FROM receipts JOIN portfolio ON id = offer_id),
                 (SELECT count(*) FROM receipts)),
  ('customer_join', (SELECT count(*) FROM ({JOINED_RECEIPTS_SQL})), (SELECT count(*) FROM receipts))
) AS checks(check_name, observed, expected)
"""

CHECK_OFFER_COVERAGE_SQL = f"""
WITH trained AS (
  SELECT DISTINCT offer_id AS id FROM ({TRAINING_RECEIPTS_SQL}) WHERE offer_id IS NOT NULL)
SELECT *, observed = expected AS passed
FROM (VALUES
  ('offer_count', (SELECT count(*) FROM trained), (SELECT count(*) FROM portfolio)),
  ('offers_without_history', (SELECT count(*) FROM portfolio ANTI JOIN trained USING (id)), 0),
  ('unlisted_offers', (SELECT count(*) FROM trained ANTI JOIN portfolio USING (id)), 0)
) AS checks(check_name, observed, expected)
"""

CHECK_SPLIT_SQL = f"""
WITH sides AS (
  SELECT avg(training_label) AS share,
         count(DISTINCT person) FILTER (training_label = 1) AS training,
         count(DISTINCT person) FILTER (training_label = 0) AS test
  FROM ({SPLIT_RECEIPTS_SQL}))
SELECT 'training_share' AS check_name, share AS observed, 0.7::DOUBLE AS expected,
       coalesce(share > 0.7, false) AS passed
FROM sides
UNION ALL
SELECT 'training_customers', training, test, training >= test FROM sides
"""

ORPHAN_RECEIPTS_SQL = f"""
SELECT person, offer_id, received_time, label,
       CASE WHEN offer_id IS NULL THEN 'missing'
            WHEN offer_id IN (SELECT id FROM portfolio) THEN 'ok'
            ELSE 'unknown' END AS offer_status,
       CASE WHEN person IS NULL THEN 'missing'
            WHEN person IN (SELECT id FROM customer_profiles) THEN 'ok'
            ELSE 'unknown' END AS customer_status
FROM ({LABEL_RECEIPTS_SQL})
WHERE offer_status <> 'ok' OR customer_status <> 'ok'
"""

ATTRIBUTION_AUDIT_SQL = f"""
SELECT id AS offer_id, count(label) AS receipts, count(duration_view) AS viewed,
       count(duration_view) FILTER (sharing > 1) AS shared_view,
       count(*) FILTER (duration_view > 24 * duration) AS after_expiry,
       count(*) FILTER (training_label = 1 AND received_time + duration_view > cutoff)
           AS after_cutoff
FROM ({CLEAN_OFFERS_SQL})
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY person, offer_id, received_time + duration_view)
                         AS sharing
           FROM ({SPLIT_RECEIPTS_SQL})) ON offer_id = id
GROUP BY id
"""

VIEW_DELAY_QUANTILES_SQL = f"""
SELECT offer_id, count(*) AS viewed, quantile_cont(duration_view, 0.25) AS q25,
       quantile_cont(duration_view, 0.5) AS q50, quantile_cont(duration_view, 0.75) AS q75
FROM ({LABEL_RECEIPTS_SQL})
WHERE label = 1
GROUP BY offer_id
"""

CHANNEL_VIEW_RATES_SQL = f"""
SELECT channel, count(DISTINCT id) AS offers, count(label) AS receipts, avg(label) AS view_rate,
       avg(duration_view) AS avg_duration_view
FROM (SELECT DISTINCT id, unnest(channels) AS channel FROM portfolio)
LEFT JOIN ({LABEL_RECEIPTS_SQL}) ON offer_id = id
WHERE channel IS NOT NULL
GROUP BY channel
"""

OFFER_FUNNEL_SQL = f"""
WITH windows AS (
  SELECT person, offer_id, received_time AS opens, received_time + duration_view AS seen,
         coalesce(received_time + 24 * duration, 'infinity'::DOUBLE) AS closes
  FROM ({LABEL_RECEIPTS_SQL}) JOIN ({CLEAN_OFFERS_SQL}) ON id = offer_id
  WHERE person IS NOT NULL AND received_time IS NOT NULL),
completions AS (
  SELECT DISTINCT person, value['offer_id'] AS offer_id, time
  FROM transcript WHERE event = 'offer completed'),
receipts AS (
  SELECT offer_id, count(*) AS receipts, count(*) FILTER (seen <= closes) AS viewed
  FROM windows GROUP BY offer_id),
outcomes AS (
  SELECT offer_id, count(DISTINCT (person, opens)) AS completed,
         count(DISTINCT (person, opens)) FILTER (time >= seen) AS completed_after_view,
         count(DISTINCT (person, time)) AS rewards
  FROM windows JOIN completions USING (person, offer_id)
  WHERE time BETWEEN opens AND closes
  GROUP BY offer_id),
hourly AS (
  SELECT person, time, sum(amount) AS amount
  FROM ({CLEAN_EVENTS_SQL}) WHERE event = 'transaction' GROUP BY ALL),
spending AS (
  SELECT offer_id, sum(amount) AS spend
  FROM (SELECT DISTINCT offer_id, person, time, amount
        FROM windows JOIN hourly USING (person) WHERE time BETWEEN opens AND closes)
  GROUP BY offer_id)
SELECT offer_id, coalesce(receipts, 0) AS receipts, coalesce(viewed, 0) AS viewed,
       coalesce(completed, 0) AS completed,
       coalesce(completed_after_view, 0) AS completed_after_view,
       reward * coalesce(rewards, 0) AS reward_cost, coalesce(spend, 0) AS spend
FROM (SELECT id AS offer_id, reward FROM portfolio)
LEFT JOIN receipts USING (offer_id)
LEFT JOIN outcomes USING (offer_id)
LEFT JOIN spending USING (offer_id)
"""

QUERY_SAVED_TABLES_SQL = f"""
SELECT offer_type, gender, training_label, count(*) AS receipts,
       count(DISTINCT person) AS customers, avg(label) AS view_rate,
       avg(duration_view) AS avg_duration_view
FROM ({SPLIT_RECEIPTS_SQL})
JOIN portfolio ON portfolio.id = offer_id
JOIN ({CLEAN_CUSTOMERS_SQL}) AS customers ON customers.id = person
GROUP BY ALL
"""
