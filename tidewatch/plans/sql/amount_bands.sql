-- amount band of each distinct transaction, closed on the right
SELECT DISTINCT ON (txn_id) txn_id, transaction_amount,
       CASE WHEN transaction_amount IS NULL OR isnan(transaction_amount) THEN NULL
            WHEN transaction_amount <= 100 THEN 'low'
            WHEN transaction_amount <= 500 THEN 'medium' ELSE 'high' END AS band
FROM txn_records
