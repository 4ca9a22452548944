-- uses: weekly_balances
-- quantities: demand_qty, supply_qty, closing_balance
SELECT * FROM weekly_balances SEMI JOIN material_needs USING (material_id)
