-- earlier transactions of the same account: how many in the last 24 hours, and the mean amount of all
SELECT txn_id, account_id, event_time,
       count(*) OVER (PARTITION BY account_id ORDER BY event_time
                      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS transactions_last_24h,
       avg(CASE WHEN isfinite(transaction_amount) THEN transaction_amount END) OVER (
           PARTITION BY account_id ORDER BY event_time
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS average_transaction_amount
FROM (SELECT DISTINCT ON (txn_id) * FROM txn_records)
