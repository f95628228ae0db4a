SELECT payment_method, count(*) AS payments, CAST(sum(payment_amount) AS BIGINT) AS total_payment
FROM payment_transactions
GROUP BY ALL
