"""DuckDB SQL reference implementations of the baseline queries, run on the raw tables."""

from offerlens.queries.labels_sql import SPLIT_RECEIPTS_SQL

_RECEIPTS_WITH_VIEW_RATES = f"""
SELECT *, avg(known) OVER () AS overall,
       coalesce(avg(known) FILTER (offer_id IS NOT NULL) OVER (PARTITION BY offer_id), overall)
           AS offer,
       coalesce(avg(known) FILTER (person IS NOT NULL) OVER (PARTITION BY person), overall)
           AS customer
FROM (SELECT *, CASE WHEN training_label = 1 THEN label END AS known FROM ({SPLIT_RECEIPTS_SQL}))
"""

BASELINE_PREDICTIONS_SQL = f"""
SELECT person, offer_id, received_time, label, offer AS probability,
       coalesce(offer > 0.5, false)::INT AS prediction
FROM ({_RECEIPTS_WITH_VIEW_RATES})
WHERE training_label = 0
"""

BASELINE_NORMALIZED_ENTROPY_SQL = f"""
WITH scored AS (
  SELECT *, least(greatest(rate, 1e-15), 1 - 1e-15) AS q
  FROM (UNPIVOT ({_RECEIPTS_WITH_VIEW_RATES}) ON overall, offer, customer INTO NAME baseline VALUE rate)),
measured AS (
  SELECT baseline, if(training_label = 1, 'training', 'test') AS split, count(*) AS row_count,
         avg(label) AS view_rate, avg(-ln(if(label = 1, q, 1 - q))) AS log_loss
  FROM scored GROUP BY ALL)
SELECT *, CASE WHEN view_rate > 0 AND view_rate < 1
               THEN -log_loss / (view_rate * ln(view_rate) + (1 - view_rate) * ln(1 - view_rate))
          END AS ne
FROM measured
"""
