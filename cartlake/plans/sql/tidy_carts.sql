-- Each cart once, with its UTC date, exact amounts and cleaned text.
SELECT DISTINCT *,
    make_timestamp(fecha_unix * 1000000)::DATE AS order_date,
    monto::DECIMAL(28, 2) AS amount,
    monto_dls::DECIMAL(28, 2) AS dollars,
    upper(trim(provincia, ' ')) AS own_province,
    upper(trim(courier, ' ')) AS carrier,
    split(email, '@')[1] || '@' || lower(split(email, '@')[2]) AS address
FROM carritos
