"""DuckDB SQL reference implementations of the label queries, run on the raw tables."""

from offerlens.queries.cleaning_sql import CLEAN_EVENTS_SQL

RECEIPT_VIEW_PAIRS_SQL = """
WITH moments AS (SELECT DISTINCT event, person, value['offer id'] AS offer_id, time FROM transcript)
SELECT receipt.person, receipt.offer_id, receipt.time AS received_time, seen.time AS viewed_time,
       (seen.time IS NOT NULL)::INT AS label
FROM moments AS receipt
LEFT JOIN moments AS seen
  ON seen.event = 'offer viewed' AND seen.person = receipt.person
 AND seen.offer_id = receipt.offer_id AND seen.time >= receipt.time
WHERE receipt.event = 'offer received'
"""

LABEL_RECEIPTS_SQL = f"""
SELECT DISTINCT ON (person, offer_id, received_time)
       person, offer_id, received_time, viewed_time - received_time AS duration_view, label
FROM ({RECEIPT_VIEW_PAIRS_SQL})
ORDER BY viewed_time
"""

CUSTOMER_CUTOFFS_SQL = f"""
SELECT person, count(received_time) AS receipts, quantile_cont(received_time, 0.75) AS cutoff
FROM ({LABEL_RECEIPTS_SQL})
WHERE person IS NOT NULL
GROUP BY person
"""

SPLIT_RECEIPTS_SQL = f"""
SELECT *, coalesce(received_time <= cutoff, false)::INT AS training_label
FROM (SELECT *, CASE WHEN person IS NOT NULL
                     THEN quantile_cont(received_time, 0.75) OVER (PARTITION BY person)
                END AS cutoff
      FROM ({LABEL_RECEIPTS_SQL}))
"""

EVENTS_UNTIL_CUTOFF_SQL = f"""
SELECT events.*
FROM ({CLEAN_EVENTS_SQL}) AS events JOIN ({CUSTOMER_CUTOFFS_SQL}) USING (person)
WHERE time <= cutoff
"""

SPLIT_SUMMARY_SQL = f"""
SELECT training_label, count(label) AS receipts,
       count(label) / nullif(sum(count(label)) OVER (), 0) AS share,
       count(DISTINCT person) AS customers
FROM (VALUES (1), (0)) AS sides(training_label)
LEFT JOIN ({SPLIT_RECEIPTS_SQL}) USING (training_label)
GROUP BY training_label
"""

# A row was last updated by the later of two deliveries: its receipt's and its matched view's.
UPSERT_RECEIPT_LABELS_SQL = """
WITH moments AS (
  SELECT event, person, value['offer id'] AS offer_id, time,
         first(delivery ORDER BY delivery NULLS FIRST) AS arrived_in
  FROM (FROM transcript UNION ALL BY NAME FROM transcript_deltas)
  GROUP BY ALL)
SELECT DISTINCT ON (receipt.person, receipt.offer_id, receipt.time)
       receipt.person, receipt.offer_id, receipt.time AS received_time,
       seen.time - receipt.time AS duration_view, (seen.time IS NOT NULL)::INT AS label,
       greatest(receipt.arrived_in, seen.arrived_in) AS changed_in
FROM moments AS receipt
LEFT JOIN moments AS seen
  ON seen.event = 'offer viewed' AND seen.person = receipt.person
 AND seen.offer_id = receipt.offer_id AND seen.time >= receipt.time
WHERE receipt.event = 'offer received'
ORDER BY seen.time
"""
