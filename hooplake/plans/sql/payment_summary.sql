-- uses: payment_totals
SELECT
    payment_method, total_payment, method || '_payment_method' AS column_name,
    if(method IS NOT NULL, list_position(methods, method), NULL) AS column_position,
    if(method = payment_method, total_payment, NULL) AS amount
FROM (
    SELECT *, unnest(coalesce(methods, [NULL])) AS method
    FROM (
        SELECT *, (
            SELECT list(payment_method ORDER BY payment_method) FROM payment_totals WHERE payment_method IS NOT NULL
        ) AS methods
        FROM payment_totals
    )
)
