-- Each registered vehicle's price changes, for its fuel and for electricity.
WITH changes AS (
    SELECT price_zone, energy_kind, make_timestamp(epoch_us(valid_from)) AS price_from,
           arg_max(unit_price, price_id) AS price
    FROM energy_prices
    WHERE valid_from IS NOT NULL AND isfinite(unit_price)
    GROUP BY ALL
)
SELECT vehicle_id, price_from, price, energy_kind = fuel_kind AS is_fuel, energy_kind = 'electricity' AS is_electricity
FROM vehicles JOIN changes USING (price_zone)
