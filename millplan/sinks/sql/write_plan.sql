-- uses: sort_by_date
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT * FROM sort_by_date
