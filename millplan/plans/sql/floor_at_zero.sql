-- quantities: required_qty, withdrawn_qty, pending_qty
SELECT *, if(required_qty < withdrawn_qty, 0, required_qty - withdrawn_qty) AS pending_qty FROM components
