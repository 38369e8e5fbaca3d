-- The seven reports of a full rebuild from the current carts and clients.
-- uses: current_carts as carritos, current_clients as clientes, trusted_reports
SELECT * FROM trusted_reports
