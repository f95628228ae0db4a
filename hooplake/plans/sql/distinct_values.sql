-- uses: payment_totals
SELECT payment_method FROM payment_totals
