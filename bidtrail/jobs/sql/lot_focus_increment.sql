WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY house_id, lot_id ORDER BY event_ts NULLS FIRST, amount NULLS FIRST, bidder_source NULLS FIRST
    ) AS place
    FROM winning_bids
), beside_entry AS (
    SELECT *, arg_min({'ts': event_ts, 'amount': amount}, place) FILTER (bidder_source = 'focus')
              OVER (PARTITION BY house_id, lot_id) AS entry
    FROM numbered
), lots AS (
    SELECT house_id, lot_id, sale_month, hammer_price, initial_price, max(currency) AS currency,
           count(*) FILTER (bidder_source = 'focus') > 0 AS has_focus,
           max(bidder_source) FILTER (place = 1) AS first_bid_source,
           max(amount) FILTER (event_ts < entry.ts AND amount < entry.amount) AS prior_bid,
           max(amount) FILTER (bidder_source = 'focus' AND amount <= hammer_price) AS final_focus_bid,
           max(bidder_source) FILTER (winning_sign = 'win') AS winner_source
    FROM beside_entry
    GROUP BY ALL
)
SELECT house_id, lot_id, sale_month, hammer_price,
       round(hammer_price::DECIMAL(24, 2) * euro_rate, 4)::DECIMAL(24, 4) AS hammer_price_eur,
       initial_price, has_focus, coalesce(prior_bid, initial_price) AS start_price, final_focus_bid,
       (final_focus_bid - start_price)::DECIMAL(15, 2) AS price_increment,
       round(price_increment::DECIMAL(24, 2) * euro_rate, 4)::DECIMAL(24, 4) AS price_increment_eur,
       coalesce(winner_source = 'focus', false) AS is_focus_win, winner_source,
       price_tier, tier_order, tier_range, first_bid_source,
       CASE WHEN NOT has_focus THEN 'no_focus'
            WHEN final_focus_bid IS NULL THEN 'none_valid'
            WHEN first_bid_source = 'focus' THEN 'focus_first'
            WHEN prior_bid IS NOT NULL THEN 'prior_bid'
            ELSE 'initial_price' END AS calculation_method
FROM lots
JOIN lot_price_tiers USING (house_id, lot_id)
LEFT JOIN load_currency_rates USING (currency)
