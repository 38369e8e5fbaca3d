-- The batch report over the current carts.
-- uses: current_carts as carritos, payment_state_share
SELECT * FROM payment_state_share
